"""Month-end histories rebuilt from one read of the packages of the loaded documents.

Recomputing a snapshot for every month end would read the corpus once per
month. Instead, every (package, version, project) is reduced once to the first
month in which it was loaded; a package's count at month end E is then the
number of its pairs whose first month is at or before E. Counts change in few
months, so they are kept as spans of months with the same count, and only spans
are shuffled. They become one row per package and month end as the last step,
where the rows are written. Ranking per month end uses the same count histogram
as the snapshots, partitioned by run date.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depadopt.functions import fill_unknown_version, month_end, safe_share, versioned_id
from depadopt.operators.counting import NAME, PROJECT, VERSION
from depadopt.operators.edges import flatten_edges
from depadopt.operators.ranking import attach_ranks, percent_rank_by_count, ranks_of_counts
from depadopt.schemas import LONG_COLUMNS, WIDE_COLUMNS
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.history import read_long_history, read_wide_history, write_partitions
from depadopt.storage import existing_partitions, stored, table_path, work_dir

#: Rows that a task sorts by month end and writes, on average, in about 150 MB of memory.
ROWS_PER_TASK = 750_000


def count_spans(first_use: DataFrame, keys: Sequence[str], last: dt.date | None, out: str) -> DataFrame:
    """(keys, ``out``, _from, _to): distinct projects per key, one row per span of month ends with the same count.

    ``first_use`` holds each project of a key once, with ``_month``, the month
    end of its first load; a NULL project counts as 0. The latest span ends
    with ``last``.
    """
    new = first_use.groupBy(*keys, "_month").agg(F.count(PROJECT).alias("_new"))
    w = Window.partitionBy(*keys).orderBy("_month")
    before_next = F.last_day(F.add_months(F.lead("_month").over(w), -1))
    return new.select(
        *keys, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(out),
        F.col("_month").alias("_from"), F.coalesce(before_next, F.lit(last).cast("date")).alias("_to"))


def each_month_end(spans: DataFrame) -> DataFrame:
    """One row per ``run_date`` of every span."""
    starts = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH"))
    return spans.withColumn("run_date", F.explode(starts)).withColumn("run_date", F.last_day("run_date")).drop("_from", "_to")


def deal_out(spans: DataFrame, *keys: str) -> DataFrame:
    """Stored ``spans`` dealt evenly to as many tasks as the rows that ``each_month_end`` makes of them need.

    Spark sizes tasks by the spans, which are far smaller than their rows.
    """
    rows = spans.agg(F.sum(F.round(F.months_between("_to", "_from")) + 1)).first()[0] or 0
    tasks = max(spans.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return spans.repartition(tasks, *keys, "_from")


def _first_months(docs: DataFrame, version: F.Column) -> tuple[DataFrame, dt.date | None]:
    """The first month end of every (name, ``version``, project), written once, and the last month end of all documents."""
    edges = flatten_edges(docs.where(F.col("loaded_at").isNotNull()), "loaded_at")
    first = stored(edges.groupBy(NAME, version.alias(VERSION), PROJECT).agg(F.min("loaded_at").alias("_at"))
                   .select(NAME, VERSION, PROJECT, month_end("_at").alias("_month")), "first_months")
    return first, docs.agg(F.max("loaded_at").alias("_at")).select(month_end("_at")).first()[0]


def _total_counts(first: DataFrame, last: dt.date | None) -> DataFrame:
    projects = first.groupBy(PROJECT).agg(F.min("_month").alias("_month")).withColumn("_all", F.lit(1))
    return each_month_end(count_spans(projects, ["_all"], last, "total_project_count").drop("_all")).checkpoint()


def _name_spans(first: DataFrame, last: dt.date | None, out: str) -> DataFrame:
    return count_spans(first.groupBy(NAME, PROJECT).agg(F.min("_month").alias("_month")), [NAME], last, out)


def backfill_long(docs: DataFrame) -> DataFrame:
    """The long snapshot as it would have been stored at every month end."""
    first, last = _first_months(docs, F.col(VERSION))
    names = _name_spans(first, last, "project_count").select(
        F.lit("name").alias("metric_level"), F.col(NAME).alias("dependency_id"), "project_count", "_from", "_to")
    versions = count_spans(first.where(F.col(VERSION).isNotNull()), [NAME, VERSION], last, "project_count").select(
        F.lit("version").alias("metric_level"), versioned_id(NAME, VERSION).alias("dependency_id"), "project_count", "_from", "_to")
    spans = names.unionByName(versions).checkpoint()
    ranked = percent_rank_by_count(each_month_end(spans), "project_count", "percentile_rank", ["run_date", "metric_level"],
                                   few_groups=False, rows=each_month_end(deal_out(spans, "dependency_id")))
    return ranked.join(F.broadcast(_total_counts(first, last)), "run_date").select(
        "metric_level", "dependency_id", "project_count", "total_project_count",
        safe_share("project_count", "total_project_count").alias("relative_distribution"),
        "percentile_rank", "run_date")


def backfill_wide(docs: DataFrame) -> DataFrame:
    """The wide snapshot as it would have been stored at every month end."""
    first, last = _first_months(docs, fill_unknown_version(VERSION))
    names = _name_spans(first, last, "project_count_name").checkpoint()
    versions = count_spans(first, [NAME, VERSION], last, "project_count_version").checkpoint()
    both = (versions.join(names.withColumnsRenamed({"_from": "_name_from", "_to": "_name_to"}), NAME)
            .withColumns({"_from": F.greatest("_from", "_name_from"), "_to": F.least("_to", "_name_to")})
            .where("_from <= _to").drop("_name_from", "_name_to"))
    joined = each_month_end(both)
    for level, spans in (("name", names), ("version", versions)):
        count = f"project_count_{level}"
        ranks = ranks_of_counts(each_month_end(spans), count, f"percentile_rank_{level}", ["run_date"])
        joined = attach_ranks(joined, ranks, ["run_date", count])
    return joined.join(F.broadcast(_total_counts(first, last)), "run_date").select(
        "run_date", NAME, VERSION,
        "project_count_name",
        safe_share("project_count_name", "total_project_count").alias("relative_distribution_name"),
        "percentile_rank_name",
        "project_count_version",
        safe_share("project_count_version", "total_project_count").alias("relative_distribution_version"),
        "percentile_rank_version")


def write_missing_months(spark: SparkSession, history: DataFrame, target: str) -> None:
    """Store each month end as its own partition, skipping months already committed."""
    done = existing_partitions(spark, target)
    todo = history.where(~F.col("run_date").cast("string").isin(done)) if done else history
    write_partitions(todo, target)


def backfill_long_history_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "backfill_long_history")
    docs = read_sbom_documents(spark, table_path(tables_dir, "sbom_documents"))
    write_missing_months(spark, backfill_long(docs), target)
    return read_long_history(spark, target).select(*LONG_COLUMNS)


def backfill_wide_history_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "backfill_wide_history")
    docs = read_sbom_documents(spark, table_path(tables_dir, "sbom_documents"))
    write_missing_months(spark, backfill_wide(docs), target)
    return read_wide_history(spark, target).select(*WIDE_COLUMNS)


# ---- reference SQL (DuckDB dialect): each month end recomputed from scratch ---------

_MONTHS = """
  SELECT CAST(last_day(m) AS DATE) AS e
  FROM (SELECT UNNEST(generate_series(
          date_trunc('month', timezone('UTC', MIN(loaded_at))),
          date_trunc('month', timezone('UTC', MAX(loaded_at))), INTERVAL 1 MONTH)) AS m
        FROM sbom_documents)
"""

_ME = f"""
  SELECT m.e AS run_date, d.sbom.documentNamespace AS project_id,
         p.pkg.name AS dependency_name, p.pkg.versionInfo AS dependency_version
  FROM ({_MONTHS}) m
  JOIN sbom_documents d ON timezone('UTC', d.loaded_at) < m.e + INTERVAL 1 DAY,
       UNNEST(d.sbom.packages) AS p(pkg)
  WHERE p.pkg.name IS NOT NULL
"""

BACKFILL_LONG_HISTORY_SQL = f"""
WITH e AS ({_ME}),
t AS (SELECT run_date, COUNT(DISTINCT project_id) AS total FROM e GROUP BY 1),
c AS (
  SELECT run_date, 'name' AS metric_level, dependency_name AS dependency_id,
         COUNT(DISTINCT project_id) AS project_count
  FROM e GROUP BY run_date, dependency_name
  UNION ALL
  SELECT run_date, 'version', dependency_name || '@' || dependency_version, COUNT(DISTINCT project_id)
  FROM e WHERE dependency_version IS NOT NULL GROUP BY run_date, dependency_name, dependency_version)
SELECT metric_level, dependency_id, CAST(project_count AS BIGINT) AS project_count,
       CAST(total AS BIGINT) AS total_project_count,
       project_count / NULLIF(total, 0)::DOUBLE AS relative_distribution,
       CAST(PERCENT_RANK() OVER (PARTITION BY run_date, metric_level ORDER BY project_count) AS DOUBLE)
         AS percentile_rank,
       run_date
FROM c JOIN t USING (run_date)
"""

BACKFILL_WIDE_HISTORY_SQL = f"""
WITH e AS ({_ME}),
t AS (SELECT run_date, COUNT(DISTINCT project_id) AS total FROM e GROUP BY 1),
n AS (SELECT run_date, dependency_name, COUNT(DISTINCT project_id) AS pcn FROM e GROUP BY 1, 2),
nr AS (SELECT *, PERCENT_RANK() OVER (PARTITION BY run_date ORDER BY pcn) AS prn FROM n),
v AS (SELECT run_date, dependency_name, COALESCE(dependency_version, '(unknown)') AS dependency_version,
             COUNT(DISTINCT project_id) AS pcv FROM e GROUP BY 1, 2, 3),
vr AS (SELECT *, PERCENT_RANK() OVER (PARTITION BY run_date ORDER BY pcv) AS prv FROM v)
SELECT run_date, dependency_name, dependency_version,
       CAST(pcn AS BIGINT) AS project_count_name, pcn / NULLIF(total, 0)::DOUBLE AS relative_distribution_name,
       CAST(prn AS DOUBLE) AS percentile_rank_name,
       CAST(pcv AS BIGINT) AS project_count_version, pcv / NULLIF(total, 0)::DOUBLE AS relative_distribution_version,
       CAST(prv AS DOUBLE) AS percentile_rank_version
FROM vr JOIN nr USING (run_date, dependency_name) JOIN t USING (run_date)
"""
