"""Latest-metric lookups against the snapshot histories.

Keys may be one string, a list of strings (or of (name, version) pairs), or
a DataFrame of keys. Lists become ``isin`` filters that reach the Parquet
scan; key tables become semi joins, which the planner can broadcast or
shuffle depending on their measured size. "Latest" is always per key, so a
key missing from the newest run returns its older row. Ties on the date are
broken by level, then by the returned metrics, so the answer is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.functions import format_run_date
from depadopt.operators.latest import latest_per_key
from depadopt.sources.requests import as_key_list, zip_pairs

NAME = "dependency_name"
VERSION = "dependency_version"

def long_ties() -> list:
    """Order of long rows sharing the newest date: level, then the returned metrics."""
    return [F.col("metric_level").asc_nulls_last(),
            F.col("relative_distribution").desc_nulls_last(),
            F.col("percentile_rank").desc_nulls_last()]


def name_ties() -> list:
    return [F.col("relative_distribution_name").desc_nulls_last(),
            F.col("percentile_rank_name").desc_nulls_last()]


def pair_ties() -> list:
    return name_ties() + [F.col("relative_distribution_version").desc_nulls_last(),
                          F.col("percentile_rank_version").desc_nulls_last()]


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def filter_key_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_keys(df: DataFrame, col: str, keys) -> DataFrame:
    """Rows whose ``col`` is one of ``keys`` (a string, a list, or a one-column DataFrame)."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(col)).distinct(), col, "left_semi")
    return df.where(F.col(col).isin(as_key_list(keys)))


def filter_pairs(df: DataFrame, pairs) -> DataFrame:
    """Rows whose (name, version) is one of ``pairs``: tuple membership, never a cross product.

    For a literal list, a name ``isin`` filter is added so the scan can skip
    row groups, and the list itself (its size is known here) is broadcast.
    """
    if isinstance(pairs, DataFrame):
        keys = pairs.select(NAME, VERSION).distinct()
        return df.join(keys, [NAME, VERSION], "left_semi")
    pairs = [tuple(p) for p in pairs]
    keys = _spark(df).createDataFrame(pairs, f"{NAME} string, {VERSION} string").distinct()
    narrowed = df.where(F.col(NAME).isin(sorted({p[0] for p in pairs if p[0] is not None})))
    return narrowed.join(F.broadcast(keys), [NAME, VERSION], "left_semi")


def _require(df: DataFrame, require_match: bool) -> DataFrame:
    if require_match and df.isEmpty():
        raise LookupError("no matching keys found")
    return df


def latest_by_ids(long_history: DataFrame, ids, require_match: bool = False) -> DataFrame:
    """Latest share and percent rank of each requested dependency id, whatever its level."""
    rows = latest_per_key(filter_keys(long_history, "dependency_id", ids), ["dependency_id"], long_ties())
    out = rows.select("dependency_id", "relative_distribution", "percentile_rank",
                      format_run_date("run_date").alias("run_date"))
    return _require(out, require_match)


def latest_by_id(long_history: DataFrame, dependency_id: str) -> DataFrame:
    """The single most recent record of one id, as zero or one row."""
    rows = (filter_key_equals(long_history, "dependency_id", dependency_id)
            .orderBy(F.col("run_date").desc(), *long_ties()).limit(1))
    return rows.select("dependency_id", "relative_distribution", "percentile_rank",
                       format_run_date("run_date").alias("run_date"))


def latest_by_ids_as_of(long_history: DataFrame, ids, as_of) -> DataFrame:
    """What ``latest_by_ids`` would have answered on ``as_of``: only runs on or before it."""
    upto = long_history.where(F.col("run_date") <= F.lit(as_of).cast("date"))
    return latest_by_ids(upto, ids)


def _pair_rows(wide_history: DataFrame, pairs) -> DataFrame:
    return latest_per_key(filter_pairs(wide_history, pairs), [NAME, VERSION], pair_ties())


def _name_rows(wide_history: DataFrame, names) -> DataFrame:
    return latest_per_key(filter_keys(wide_history, NAME, names), [NAME], name_ties())


def latest_by_pairs(wide_history: DataFrame, pairs, require_match: bool = False) -> DataFrame:
    """Latest name- and version-level metrics of each requested (name, version).

    The name metrics come from the pair's own row, so they may be older than
    the name's newest run.
    """
    rows = _pair_rows(wide_history, pairs)
    out = rows.select(
        NAME, VERSION,
        F.col("relative_distribution_name").alias("relative_distribution"),
        F.col("percentile_rank_name").alias("percentile_rank"),
        "relative_distribution_version",
        "percentile_rank_version",
        format_run_date("run_date").alias("run_date"),
        F.lit(1).cast("bigint").alias("rn"),
    )
    return _require(out, require_match)


def pad_version_columns() -> list:
    """Typed NULL version columns, so name lookups share the pair lookup's schema."""
    return [F.lit(None).cast("string").alias(VERSION)]


def latest_by_names(wide_history: DataFrame, names, require_match: bool = False) -> DataFrame:
    """Latest name-level metrics, with the version columns present and NULL."""
    rows = _name_rows(wide_history, names)
    out = rows.select(
        NAME,
        *pad_version_columns(),
        F.col("relative_distribution_name").alias("relative_distribution"),
        F.col("percentile_rank_name").alias("percentile_rank"),
        F.lit(None).cast("double").alias("relative_distribution_version"),
        F.lit(None).cast("double").alias("percentile_rank_version"),
        format_run_date("run_date").alias("run_date"),
        F.lit(1).cast("bigint").alias("rn"),
    )
    return _require(out, require_match)


def latest_version_metrics(wide_history: DataFrame, pairs) -> DataFrame:
    """Latest version-level share and percent rank of each requested pair."""
    rows = _pair_rows(wide_history, pairs)
    return rows.select(
        NAME, VERSION,
        F.col("relative_distribution_version").alias("relative_distribution"),
        F.col("percentile_rank_version").alias("percentile_rank"),
        format_run_date("run_date").alias("run_date"),
    )


def latest_name_metrics(wide_history: DataFrame, names) -> DataFrame:
    """Latest name-level share and percent rank, without padding columns."""
    rows = _name_rows(wide_history, names)
    return rows.select(
        NAME,
        F.col("relative_distribution_name").alias("relative_distribution"),
        F.col("percentile_rank_name").alias("percentile_rank"),
        format_run_date("run_date").alias("run_date"),
    )


def lookup(wide_history: DataFrame, names, versions: Sequence[str] | str | None = None,
           require_match: bool = False) -> DataFrame:
    """Name-only lookup without versions, pair lookup with them.

    Lengths are checked before any Spark job runs, because zipping arrays of
    unequal length would silently pad with NULLs.
    """
    if not as_key_list(versions):
        return latest_by_names(wide_history, as_key_list(names), require_match)
    return latest_by_pairs(wide_history, zip_pairs(names, versions), require_match)


def unmatched_keys(keys: DataFrame, history: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Requested keys that no history row carries, in any run."""
    key_cols = list(key_cols)
    return keys.select(*key_cols).distinct().join(
        history.select(*key_cols).distinct(), key_cols, "left_anti")
