"""Batch lookups: every queued request answered against the stored histories.

The request table is exploded into key tables with array functions; each
distinct key is looked up once, then joined back to the requests that asked
for it. The looked-up rows are stored first: the join then shuffles both of
its sides, and adaptive execution can split a key that most requests ask for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.operators import lookups as lk
from depadopt.sources.history import read_long_history, read_wide_history
from depadopt.sources.requests import (
    id_request_keys,
    id_requests,
    name_request_keys,
    pair_request_keys,
    read_requests,
    requested_ids,
    requested_names,
    requested_pairs,
    wide_requests,
)
from depadopt.storage import table_path, work_dir

ID_ANSWER_COLUMNS = ["request_id", "status", "dependency_id", "relative_distribution",
                     "percentile_rank", "run_date"]
NAME_ANSWER_COLUMNS = ["request_id", "status", "dependency_name", "dependency_version",
                       "relative_distribution", "percentile_rank", "relative_distribution_version",
                       "percentile_rank_version", "run_date", "rn"]
_TYPES = {"dependency_id": "string", "dependency_name": "string", "dependency_version": "string",
          "relative_distribution": "double", "percentile_rank": "double",
          "relative_distribution_version": "double", "percentile_rank_version": "double",
          "run_date": "string", "rn": "bigint"}


def _status_only(requests: DataFrame, status: str, columns: list[str]) -> DataFrame:
    return requests.select(
        "request_id", F.lit(status).alias("status"),
        *[F.lit(None).cast(_TYPES[c]).alias(c) for c in columns[2:]])


def _stored(df: DataFrame) -> DataFrame:
    target = work_dir(df.sparkSession, "looked_up")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def answer_id_requests(long_history: DataFrame, requests: DataFrame) -> DataFrame:
    """One answer per id request: an ``ok`` row per found id, else one ``not_found`` row."""
    keys = id_request_keys(requests)
    latest = _stored(lk.latest_by_ids(long_history, keys.select("dependency_id")))
    ok = keys.join(latest, "dependency_id", "inner").select(
        "request_id", F.lit("ok").alias("status"), *ID_ANSWER_COLUMNS[2:])
    missing = id_requests(requests).select("request_id").join(
        ok.select("request_id"), "request_id", "left_anti")
    return ok.unionByName(_status_only(missing, "not_found", ID_ANSWER_COLUMNS))


def answer_name_requests(wide_history: DataFrame, requests: DataFrame) -> DataFrame:
    """One answer per wide request: ``rejected`` when versions do not align with names,
    else ``ok`` rows of the pair or name lookup, else one ``not_found`` row."""
    pair_keys = pair_request_keys(requests)
    name_keys = name_request_keys(requests)
    by_pair = pair_keys.join(
        _stored(lk.latest_by_pairs(wide_history, pair_keys)), ["dependency_name", "dependency_version"], "inner")
    by_name = name_keys.join(
        _stored(lk.latest_by_names(wide_history, name_keys.select("dependency_name"))), "dependency_name", "inner")
    ok = (by_pair.unionByName(by_name)
          .select("request_id", F.lit("ok").alias("status"), *NAME_ANSWER_COLUMNS[2:]))
    reqs = wide_requests(requests)
    rejected = _status_only(reqs.where(F.col("kind") == "rejected"), "rejected", NAME_ANSWER_COLUMNS)
    missing = (reqs.where(F.col("kind") != "rejected").select("request_id")
               .join(ok.select("request_id"), "request_id", "left_anti"))
    return ok.unionByName(rejected).unionByName(_status_only(missing, "not_found", NAME_ANSWER_COLUMNS))


def export_json(df: DataFrame, target: str) -> None:
    """Write rows as JSON lines that keep NULL fields, so every record has the same keys."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(target)


def read_json_lines(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.text(target).select(F.col("value").alias("line"))


# ---- jobs over a folder of tables -------------------------------------------------

def _long(spark, d):
    return read_long_history(spark, table_path(d, "adoption_long_history"))


def _wide(spark, d):
    return read_wide_history(spark, table_path(d, "adoption_wide_history"))


def _requests(spark, d):
    return read_requests(spark, table_path(d, "metric_requests"))


def latest_by_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.latest_by_ids(_long(spark, tables_dir), requested_ids(_requests(spark, tables_dir)))


def latest_by_ids_as_of_job(spark: SparkSession, tables_dir: str, as_of=dt.date(2025, 6, 30)) -> DataFrame:
    return lk.latest_by_ids_as_of(_long(spark, tables_dir), requested_ids(_requests(spark, tables_dir)), as_of)


def latest_by_id_each_job(spark: SparkSession, tables_dir: str, dependency_id: str | None = None) -> DataFrame:
    """The single-id lookup of ``dependency_id``, or without one of every requested id, as a table.

    Equivalent to calling ``latest_by_id`` once per id, but planned as one
    distributed top-1-per-id instead of one Spark job per id.
    """
    if dependency_id is not None:
        return lk.latest_by_id(_long(spark, tables_dir), dependency_id)
    return lk.latest_by_ids(_long(spark, tables_dir), requested_ids(_requests(spark, tables_dir)))


def latest_by_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.latest_by_pairs(_wide(spark, tables_dir), requested_pairs(_requests(spark, tables_dir)))


def latest_by_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.latest_by_names(_wide(spark, tables_dir), requested_names(_requests(spark, tables_dir)))


def latest_version_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.latest_version_metrics(_wide(spark, tables_dir), requested_pairs(_requests(spark, tables_dir)))


def latest_name_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.latest_name_metrics(_wide(spark, tables_dir), requested_names(_requests(spark, tables_dir)))


def unmatched_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.unmatched_keys(requested_ids(_requests(spark, tables_dir)), _long(spark, tables_dir),
                             ["dependency_id"])


def unmatched_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.unmatched_keys(requested_names(_requests(spark, tables_dir)), _wide(spark, tables_dir),
                             ["dependency_name"])


def unmatched_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.unmatched_keys(requested_pairs(_requests(spark, tables_dir)), _wide(spark, tables_dir),
                             ["dependency_name", "dependency_version"])


def answer_id_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_id_requests(_long(spark, tables_dir), _requests(spark, tables_dir))


def answer_name_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_name_requests(_wide(spark, tables_dir), _requests(spark, tables_dir))


def export_lookup_json_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the name lookup's rows as JSON lines and return the written lines."""
    target = target or work_dir(spark, "lookup_json")
    export_json(latest_by_names_job(spark, tables_dir), target)
    return read_json_lines(spark, target)


# ---- reference SQL (DuckDB dialect) over the same tables ---------------------------

REQUESTED_IDS_SQL = """
SELECT DISTINCT k AS dependency_id
FROM (SELECT UNNEST(dependency_ids) AS k FROM metric_requests WHERE target = 'long')
WHERE k IS NOT NULL
"""

_WIDE_REQ = """
SELECT request_id, dependency_names AS n, dependency_versions AS v,
       CASE WHEN COALESCE(len(dependency_versions), 0) = 0 THEN 'names'
            WHEN len(dependency_versions) = COALESCE(len(dependency_names), 0) THEN 'pairs'
            ELSE 'rejected' END AS kind
FROM metric_requests WHERE target = 'wide'
"""

REQUESTED_NAMES_SQL = f"""
SELECT DISTINCT k AS dependency_name
FROM (SELECT UNNEST(n) AS k FROM ({_WIDE_REQ}) WHERE kind = 'names')
WHERE k IS NOT NULL
"""

PAIR_KEYS_SQL = f"""
SELECT DISTINCT request_id, n[i] AS dependency_name, v[i] AS dependency_version
FROM (SELECT request_id, n, v, UNNEST(range(1, len(n) + 1)) AS i
      FROM ({_WIDE_REQ}) WHERE kind = 'pairs')
WHERE n[i] IS NOT NULL AND v[i] IS NOT NULL
"""

REQUESTED_PAIRS_SQL = f"SELECT DISTINCT dependency_name, dependency_version FROM ({PAIR_KEYS_SQL})"

LATEST_LONG_SQL = """
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dependency_id ORDER BY run_date DESC,
            metric_level ASC NULLS LAST, relative_distribution DESC NULLS LAST,
            percentile_rank DESC NULLS LAST) AS rn
  FROM adoption_long_history) WHERE rn = 1
"""

LATEST_BY_IDS_SQL = f"""
SELECT h.dependency_id, h.relative_distribution, h.percentile_rank,
       strftime(h.run_date, '%Y-%m-%d') AS run_date
FROM ({LATEST_LONG_SQL}) h JOIN ({REQUESTED_IDS_SQL}) r USING (dependency_id)
"""

LATEST_BY_IDS_AS_OF_SQL = LATEST_BY_IDS_SQL.replace(
    "FROM adoption_long_history", "FROM adoption_long_history WHERE run_date <= DATE '2025-06-30'")

_NAME_ORDER = ("relative_distribution_name DESC NULLS LAST, percentile_rank_name DESC NULLS LAST")
_PAIR_ORDER = (_NAME_ORDER + ", relative_distribution_version DESC NULLS LAST, "
               "percentile_rank_version DESC NULLS LAST")

LATEST_PAIR_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dependency_name, dependency_version
            ORDER BY run_date DESC, {_PAIR_ORDER}) AS rn
  FROM adoption_wide_history) WHERE rn = 1
"""

LATEST_NAME_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dependency_name ORDER BY run_date DESC, {_NAME_ORDER}) AS rn
  FROM adoption_wide_history) WHERE rn = 1
"""

LATEST_BY_PAIRS_SQL = f"""
SELECT h.dependency_name, h.dependency_version,
       h.relative_distribution_name AS relative_distribution,
       h.percentile_rank_name AS percentile_rank,
       h.relative_distribution_version, h.percentile_rank_version,
       strftime(h.run_date, '%Y-%m-%d') AS run_date, CAST(1 AS BIGINT) AS rn
FROM ({LATEST_PAIR_ROWS_SQL}) h JOIN ({REQUESTED_PAIRS_SQL}) r USING (dependency_name, dependency_version)
"""

LATEST_BY_NAMES_SQL = f"""
SELECT h.dependency_name, CAST(NULL AS VARCHAR) AS dependency_version,
       h.relative_distribution_name AS relative_distribution,
       h.percentile_rank_name AS percentile_rank,
       CAST(NULL AS DOUBLE) AS relative_distribution_version,
       CAST(NULL AS DOUBLE) AS percentile_rank_version,
       strftime(h.run_date, '%Y-%m-%d') AS run_date, CAST(1 AS BIGINT) AS rn
FROM ({LATEST_NAME_ROWS_SQL}) h JOIN ({REQUESTED_NAMES_SQL}) r USING (dependency_name)
"""

LATEST_VERSION_METRICS_SQL = f"""
SELECT h.dependency_name, h.dependency_version,
       h.relative_distribution_version AS relative_distribution,
       h.percentile_rank_version AS percentile_rank,
       strftime(h.run_date, '%Y-%m-%d') AS run_date
FROM ({LATEST_PAIR_ROWS_SQL}) h JOIN ({REQUESTED_PAIRS_SQL}) r USING (dependency_name, dependency_version)
"""

LATEST_NAME_METRICS_SQL = f"""
SELECT h.dependency_name,
       h.relative_distribution_name AS relative_distribution,
       h.percentile_rank_name AS percentile_rank,
       strftime(h.run_date, '%Y-%m-%d') AS run_date
FROM ({LATEST_NAME_ROWS_SQL}) h JOIN ({REQUESTED_NAMES_SQL}) r USING (dependency_name)
"""

UNMATCHED_IDS_SQL = f"""
SELECT dependency_id FROM ({REQUESTED_IDS_SQL})
WHERE dependency_id NOT IN (SELECT dependency_id FROM adoption_long_history)
"""

UNMATCHED_NAMES_SQL = f"""
SELECT dependency_name FROM ({REQUESTED_NAMES_SQL})
WHERE dependency_name NOT IN (SELECT dependency_name FROM adoption_wide_history)
"""

UNMATCHED_PAIRS_SQL = f"""
SELECT r.dependency_name, r.dependency_version FROM ({REQUESTED_PAIRS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM adoption_wide_history h
                  WHERE h.dependency_name = r.dependency_name
                    AND h.dependency_version = r.dependency_version)
"""

ANSWER_ID_REQUESTS_SQL = f"""
WITH keys AS (
  SELECT DISTINCT request_id, k AS dependency_id
  FROM (SELECT request_id, UNNEST(dependency_ids) AS k FROM metric_requests WHERE target = 'long')
  WHERE k IS NOT NULL
),
ok AS (
  SELECT k.request_id, 'ok' AS status, h.dependency_id, h.relative_distribution,
         h.percentile_rank, strftime(h.run_date, '%Y-%m-%d') AS run_date
  FROM keys k JOIN ({LATEST_LONG_SQL}) h USING (dependency_id)
)
SELECT * FROM ok
UNION ALL
SELECT request_id, 'not_found', NULL, NULL, NULL, NULL
FROM metric_requests
WHERE target = 'long' AND request_id NOT IN (SELECT request_id FROM ok)
"""

ANSWER_NAME_REQUESTS_SQL = f"""
WITH req AS ({_WIDE_REQ}),
name_keys AS (
  SELECT DISTINCT request_id, k AS dependency_name
  FROM (SELECT request_id, UNNEST(n) AS k FROM req WHERE kind = 'names') WHERE k IS NOT NULL
),
pair_keys AS ({PAIR_KEYS_SQL}),
ok AS (
  SELECT p.request_id, 'ok' AS status, h.dependency_name, h.dependency_version,
         h.relative_distribution_name AS relative_distribution,
         h.percentile_rank_name AS percentile_rank,
         h.relative_distribution_version, h.percentile_rank_version,
         strftime(h.run_date, '%Y-%m-%d') AS run_date, CAST(1 AS BIGINT) AS rn
  FROM pair_keys p JOIN ({LATEST_PAIR_ROWS_SQL}) h USING (dependency_name, dependency_version)
  UNION ALL
  SELECT k.request_id, 'ok', h.dependency_name, CAST(NULL AS VARCHAR),
         h.relative_distribution_name, h.percentile_rank_name,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         strftime(h.run_date, '%Y-%m-%d'), CAST(1 AS BIGINT)
  FROM name_keys k JOIN ({LATEST_NAME_ROWS_SQL}) h USING (dependency_name)
)
SELECT * FROM ok
UNION ALL
SELECT request_id, 'rejected', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM req WHERE kind = 'rejected'
UNION ALL
SELECT request_id, 'not_found', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM req WHERE kind <> 'rejected' AND request_id NOT IN (SELECT request_id FROM ok)
"""
