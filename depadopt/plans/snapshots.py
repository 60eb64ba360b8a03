"""The two adoption models and the corpus-wide name ranking.

Long model: one row per package name and one per known ``name@version``,
stacked, each with its distinct-project count, the share of all projects and
the percent rank of that share within its level.

Wide model: one row per (name, version), NULL versions bucketed as
``(unknown)``, with the name-level and the version-level metrics side by
side. Names are ranked among names before the join, versions among all
pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.functions import safe_share, stamp_run_date, versioned_id
from depadopt.functions.columns import utc_today
from depadopt.operators.counting import (
    NAME,
    VERSION,
    attach_total,
    count_by_filled_version,
    count_by_known_version,
    count_by_name,
    count_projects,
    distinct_usage,
)
from depadopt.operators.edges import flatten_edges
from depadopt.operators.ranking import percent_rank_by_count
from depadopt.schemas import LONG_COLUMNS, WIDE_COLUMNS
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.history import read_long_history, read_wide_history, write_snapshot
from depadopt.storage import shared_dir, table_path, work_dir

DEFAULT_RUN_DATE = dt.date(2025, 12, 31)

def long_order() -> list:
    """Stored order of a long run: level ascending, share descending."""
    return [F.col("metric_level"), F.col("relative_distribution").desc()]


def wide_order() -> list:
    """Stored order of a wide run: name share descending, then name, then version as text."""
    return [F.col("relative_distribution_name").desc(), F.col(NAME), F.col(VERSION)]


def usage_of(docs: DataFrame, materialize: bool = False) -> DataFrame:
    """Distinct (name, version, project) triples of a document table.

    Catalyst folds the shared ``distinct`` into each consumer's own
    aggregate, which would scan the documents once per level. With
    ``materialize`` the triples are written once to the shared checkpoint
    folder, so the documents are read and shuffled a single time, every level
    aggregates the far smaller triples, and a lost executor recomputes from
    the checkpoint instead of from the raw documents.
    """
    usage = distinct_usage(flatten_edges(docs))
    if not materialize:
        return usage
    shared_dir(docs.sparkSession)
    return usage.checkpoint(eager=True)


def long_from_usage(usage: DataFrame, run_date=None, materialize: bool = False,
                    names: DataFrame | None = None, total: DataFrame | None = None) -> DataFrame:
    """Long snapshot of distinct usage triples.

    ``names`` and ``total`` are the stored results of ``count_by_name`` and
    ``count_projects``, when a caller has them from another model of the usage.
    """
    total = count_projects(usage) if total is None else total
    names = (count_by_name(usage) if names is None else names).select(
        F.lit("name").alias("metric_level"), F.col(NAME).alias("dependency_id"), "project_count")
    versions = count_by_known_version(usage).select(
        F.lit("version").alias("metric_level"),
        versioned_id(NAME, VERSION).alias("dependency_id"),
        "project_count")
    levels = names.unionByName(versions)
    ranked = percent_rank_by_count(levels, "project_count", "percentile_rank", ["metric_level"], materialize)
    return attach_total(ranked, total).select(
        "metric_level",
        "dependency_id",
        "project_count",
        "total_project_count",
        safe_share("project_count", "total_project_count").alias("relative_distribution"),
        "percentile_rank",
        stamp_run_date(run_date).alias("run_date"),
    )


def adoption_long(docs: DataFrame, run_date=None) -> DataFrame:
    """Long snapshot of a document table (see module docstring)."""
    return long_from_usage(usage_of(docs), run_date)


def wide_from_usage(usage: DataFrame, run_date=None, materialize: bool = False,
                    names: DataFrame | None = None, total: DataFrame | None = None) -> DataFrame:
    """Wide snapshot of distinct usage triples; ``names`` and ``total`` as in ``long_from_usage``."""
    total = count_projects(usage) if total is None else total
    counted = count_by_name(usage) if names is None else names
    names = percent_rank_by_count(
        counted.withColumnRenamed("project_count", "project_count_name"), "project_count_name", "percentile_rank_name",
        materialize=materialize and names is None)
    versions = percent_rank_by_count(
        count_by_filled_version(usage, "project_count_version"),
        "project_count_version", "percentile_rank_version", materialize=materialize)
    joined = attach_total(versions.join(names, NAME, "inner"), total)
    return joined.select(
        stamp_run_date(run_date).alias("run_date"),
        NAME,
        VERSION,
        "project_count_name",
        safe_share("project_count_name", "total_project_count").alias("relative_distribution_name"),
        "percentile_rank_name",
        "project_count_version",
        safe_share("project_count_version", "total_project_count").alias("relative_distribution_version"),
        "percentile_rank_version",
    )


def adoption_wide(docs: DataFrame, run_date=None) -> DataFrame:
    """Wide snapshot of a document table (see module docstring)."""
    return wide_from_usage(usage_of(docs), run_date)


def name_ranking_from_usage(usage: DataFrame, materialize: bool = False) -> DataFrame:
    counts = percent_rank_by_count(count_by_name(usage), "project_count", "percentile_rank",
                                   materialize=materialize)
    return attach_total(counts, count_projects(usage)).select(
        NAME,
        "project_count",
        "total_project_count",
        safe_share("project_count", "total_project_count").alias("relative_distribution"),
        "percentile_rank",
    )


def name_adoption_ranking(docs: DataFrame) -> DataFrame:
    """Count, share and percent rank of every package name over the whole corpus."""
    return name_ranking_from_usage(usage_of(docs))


def total_projects(docs: DataFrame) -> DataFrame:
    """One row: distinct projects listing at least one named package."""
    edges = flatten_edges(docs)
    return edges.agg(F.count_distinct("project_id").alias("total_project_count"))


def sort_long(long: DataFrame) -> DataFrame:
    """Level ascending, share descending."""
    return long.orderBy(*long_order())


def sort_wide(wide: DataFrame) -> DataFrame:
    """Name share descending, then name, then version as text."""
    return wide.orderBy(*wide_order())


def store_long_snapshot(long: DataFrame, history_path: str, known_nonempty: bool = False) -> DataFrame:
    """Write a long snapshot as its ``run_date`` partition of the long history."""
    return write_snapshot(long.select(*LONG_COLUMNS), history_path, long_order(), known_nonempty)


def store_wide_snapshot(wide: DataFrame, history_path: str, known_nonempty: bool = False) -> DataFrame:
    """Write a wide snapshot as its ``run_date`` partition of the wide history."""
    return write_snapshot(wide.select(*WIDE_COLUMNS), history_path, wide_order(), known_nonempty)


def _require_usage(usage: DataFrame) -> None:
    """Every usage triple yields at least one snapshot row, so an empty corpus is caught here."""
    if usage.isEmpty():
        raise ValueError("refusing to store an empty snapshot: no named packages in the documents")


# ---- jobs over a folder of tables -------------------------------------------------

def _docs(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    return read_sbom_documents(spark, table_path(tables_dir, "sbom_documents"), full)


def flatten_sbom_edges_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the edge table of the loaded documents and return it as stored."""
    target = target or work_dir(spark, "sbom_edges")
    flatten_edges(_docs(spark, tables_dir)).select(
        "project_id", "dependency_name", "dependency_version").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def count_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_projects(_docs(spark, tables_dir))


def name_adoption_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_ranking_from_usage(usage_of(_docs(spark, tables_dir), materialize=True), materialize=True)


def adoption_long_snapshot_job(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, history_path: str | None = None
) -> DataFrame:
    """Compute the long snapshot, store it in the long history, return the stored run."""
    run_date = run_date or utc_today()  # once, as the run may pass midnight
    history_path = history_path or work_dir(spark, "adoption_long_history")
    usage = usage_of(_docs(spark, tables_dir), materialize=True)
    _require_usage(usage)
    store_long_snapshot(long_from_usage(usage, run_date, materialize=True), history_path, known_nonempty=True)
    return (read_long_history(spark, history_path)
            .where(F.col("run_date") == stamp_run_date(run_date)).select(*LONG_COLUMNS))


def adoption_wide_snapshot_job(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, history_path: str | None = None
) -> DataFrame:
    """Compute the wide snapshot, store it in the wide history, return the stored run."""
    run_date = run_date or utc_today()  # once, as the run may pass midnight
    history_path = history_path or work_dir(spark, "adoption_wide_history")
    usage = usage_of(_docs(spark, tables_dir), materialize=True)
    _require_usage(usage)
    store_wide_snapshot(wide_from_usage(usage, run_date, materialize=True), history_path, known_nonempty=True)
    return (read_wide_history(spark, history_path)
            .where(F.col("run_date") == stamp_run_date(run_date)).select(*WIDE_COLUMNS))


# ---- reference SQL (DuckDB dialect) over the same tables ---------------------------

# Named package rows of the documents, the input of every model.
PACKAGE_ROWS_SQL = """
  SELECT d.sbom.documentNamespace AS project_id,
         p.pkg.name AS dependency_name,
         p.pkg.versionInfo AS dependency_version
  FROM sbom_documents d, UNNEST(d.sbom.packages) AS p(pkg)
  WHERE p.pkg.name IS NOT NULL
"""

FLATTEN_EDGES_SQL = PACKAGE_ROWS_SQL

COUNT_PROJECTS_SQL = f"""
SELECT CAST(COUNT(DISTINCT project_id) AS BIGINT) AS total_project_count
FROM ({PACKAGE_ROWS_SQL}) e
"""

NAME_ADOPTION_RANKING_SQL = f"""
WITH e AS ({PACKAGE_ROWS_SQL}),
t AS (SELECT COUNT(DISTINCT project_id) AS total FROM e),
n AS (SELECT dependency_name, COUNT(DISTINCT project_id) AS project_count FROM e GROUP BY 1)
SELECT dependency_name,
       CAST(project_count AS BIGINT) AS project_count,
       CAST(total AS BIGINT) AS total_project_count,
       project_count / NULLIF(total, 0)::DOUBLE AS relative_distribution,
       CAST(PERCENT_RANK() OVER (ORDER BY project_count) AS DOUBLE) AS percentile_rank
FROM n, t
"""

ADOPTION_LONG_SQL = f"""
WITH e AS ({PACKAGE_ROWS_SQL}),
t AS (SELECT COUNT(DISTINCT project_id) AS total FROM e),
c AS (
  SELECT 'name' AS metric_level, dependency_name AS dependency_id,
         COUNT(DISTINCT project_id) AS project_count
  FROM e GROUP BY dependency_name
  UNION ALL
  SELECT 'version', dependency_name || '@' || dependency_version,
         COUNT(DISTINCT project_id)
  FROM e WHERE dependency_version IS NOT NULL GROUP BY dependency_name, dependency_version
)
SELECT metric_level, dependency_id,
       CAST(project_count AS BIGINT) AS project_count,
       CAST(total AS BIGINT) AS total_project_count,
       project_count / NULLIF(total, 0)::DOUBLE AS relative_distribution,
       CAST(PERCENT_RANK() OVER (PARTITION BY metric_level ORDER BY project_count) AS DOUBLE)
         AS percentile_rank,
       DATE '{DEFAULT_RUN_DATE.isoformat()}' AS run_date
FROM c, t
"""

ADOPTION_WIDE_SQL = f"""
WITH e AS ({PACKAGE_ROWS_SQL}),
t AS (SELECT COUNT(DISTINCT project_id) AS total FROM e),
n AS (
  SELECT dependency_name, COUNT(DISTINCT project_id) AS pcn FROM e GROUP BY 1
),
nr AS (SELECT *, PERCENT_RANK() OVER (ORDER BY pcn) AS prn FROM n),
v AS (
  SELECT dependency_name, COALESCE(dependency_version, '(unknown)') AS dependency_version,
         COUNT(DISTINCT project_id) AS pcv
  FROM e GROUP BY 1, 2
),
vr AS (SELECT *, PERCENT_RANK() OVER (ORDER BY pcv) AS prv FROM v)
SELECT DATE '{DEFAULT_RUN_DATE.isoformat()}' AS run_date,
       vr.dependency_name, vr.dependency_version,
       CAST(pcn AS BIGINT) AS project_count_name,
       pcn / NULLIF(total, 0)::DOUBLE AS relative_distribution_name,
       CAST(prn AS DOUBLE) AS percentile_rank_name,
       CAST(pcv AS BIGINT) AS project_count_version,
       pcv / NULLIF(total, 0)::DOUBLE AS relative_distribution_version,
       CAST(prv AS DOUBLE) AS percentile_rank_version
FROM vr JOIN nr USING (dependency_name), t
"""
