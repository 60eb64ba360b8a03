"""Reports and maintenance jobs over the stored snapshot histories.

The histories grow by one run per schedule, so every report here is an
aggregation keyed by dependency (or by run), never a scan that collects a
run to the driver. Where a report needs "the newest run" or "the two newest
runs", the run dates are found with an aggregate over the distinct dates and
broadcast back: one row per stored run, a size bounded by the schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depadopt.operators.latest import latest_dates, latest_per_key
from depadopt.operators.lookups import long_ties, name_ties, pair_ties
from depadopt.schemas import CURRENT, LONG, LONG_COLUMNS, WIDE, WIDE_COLUMNS
from depadopt.sources.history import (
    finish_replacements, import_history, read_long_history, read_wide_history, replace_rows, write_table)
from depadopt.storage import path_exists, table_path, work_dir

NAME = "dependency_name"
VERSION = "dependency_version"
#: Parts of a current-metrics table. More make smaller rewrites, and smaller files.
CURRENT_PARTS = 16

def long_row_ties() -> list:
    """Order of an id's rows sharing the newest date, down to every column."""
    return long_ties() + [F.col("project_count").desc(), F.col("total_project_count").desc()]


def name_row_ties() -> list:
    return name_ties() + [F.col("project_count_name").desc()]


def wide_row_ties() -> list:
    return pair_ties() + [F.col("project_count_name").desc(), F.col("project_count_version").desc()]


# ---- current-metrics tables ----------------------------------------------------------

def current_long_metrics(long_history: DataFrame) -> DataFrame:
    """Per dependency id, its row from the newest run that holds it."""
    return latest_per_key(long_history, ["dependency_id"], long_row_ties()).select(*LONG_COLUMNS)


def current_wide_metrics(wide_history: DataFrame) -> DataFrame:
    """Per (name, version), its row from the newest run that holds it."""
    return latest_per_key(wide_history, [NAME, VERSION], wide_row_ties()).select(*WIDE_COLUMNS)


def current_name_metrics(wide_history: DataFrame) -> DataFrame:
    """Per name, its name-level metrics from the newest run that holds it."""
    rows = latest_per_key(wide_history, [NAME], name_row_ties())
    return rows.select(NAME, "project_count_name", "relative_distribution_name",
                       "percentile_rank_name", "run_date")


def merge_run(current: DataFrame, run: DataFrame) -> DataFrame:
    """Upsert one run into a current-metrics table keyed by (name, version).

    A new pair is inserted, a pair with an older row is replaced, and a row of
    the same or an earlier date leaves the current row unchanged, so merging
    a run twice is a no-op.
    """
    tagged = (current.select(*WIDE_COLUMNS).withColumn("_incoming", F.lit(1))
              .unionByName(run.select(*WIDE_COLUMNS).withColumn("_incoming", F.lit(2))))
    ties = [F.col("_incoming").asc()] + wide_row_ties()
    return latest_per_key(tagged, [NAME, VERSION], ties).select(*WIDE_COLUMNS)


def current_part(parts: int) -> Column:
    """The part of a current-metrics table that holds a (name, version)."""
    return F.pmod(F.xxhash64(NAME, VERSION), F.lit(parts)).cast("int").alias("part")


def merge_into_current(spark: SparkSession, run: DataFrame, target: str, parts: int = CURRENT_PARTS) -> None:
    """Upsert one run into the current-metrics table ``target/current``.

    The table is split by a hash of the key, and only parts that the run has
    keys of are read and rewritten; all others keep their files.
    """
    run = run.select(*WIDE_COLUMNS, current_part(parts))
    touched = [r.part for r in run.select("part").distinct().collect()]  # at most ``parts`` numbers
    current = (spark.read.schema(CURRENT).parquet(f"{target}/current").where(F.col("part").isin(touched))
               if path_exists(spark, f"{target}/current") else run.limit(0))
    replace_rows(merge_run(current, run).select("*", current_part(parts)), f"{target}/current", "part", f"{target}/copies")


def merge_history_into_current(spark: SparkSession, wide_history: DataFrame, target: str,
                               parts: int = CURRENT_PARTS) -> DataFrame:
    """Merge the runs of ``wide_history`` that are newer than the current table at ``target``, oldest first.

    A merge that a stop interrupted is completed first, so a restart neither
    loses nor repeats a run. The loop is over run dates, a handful of values
    per year, not over data.
    """
    table = f"{target}/current"
    finish_replacements(spark, CURRENT, table, "part", f"{target}/copies")
    last = spark.read.schema(CURRENT).parquet(table).agg(F.max("run_date")).first()[0] if path_exists(spark, table) else None
    runs = wide_history if last is None else wide_history.where(F.col("run_date") > F.lit(last))
    for date, in runs.select("run_date").distinct().orderBy("run_date").collect():
        merge_into_current(spark, wide_history.where(F.col("run_date") == F.lit(date)), target, parts)
    if not path_exists(spark, table):
        return wide_history.limit(0).select(*WIDE_COLUMNS)
    return spark.read.schema(CURRENT).parquet(table).select(*WIDE_COLUMNS)


# ---- trends and changes ---------------------------------------------------------------

def name_share_trend(wide_history: DataFrame) -> DataFrame:
    """Per (name, run): the name's share and the change since its previous run."""
    per_run = wide_history.groupBy(NAME, "run_date").agg(F.max("relative_distribution_name").alias("share"))
    w = Window.partitionBy(NAME).orderBy("run_date")
    return per_run.select(
        NAME, "run_date", "share",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag("share").over(w).alias("prev_share"),
    ).withColumn("change", F.col("share") - F.col("prev_share"))


def _two_newest(history: DataFrame) -> DataFrame:
    """The two newest run dates (position 1 newest), or no rows with fewer than two runs."""
    dates = latest_dates(history, 2)
    return (dates.withColumn("_runs", F.count(F.lit(1)).over(Window.partitionBy()))
                 .where(F.col("_runs") == 2).drop("_runs"))


def percentile_movers(wide_history: DataFrame, top: int = 20) -> DataFrame:
    """The names whose name-level percent rank moved most between the two newest runs."""
    runs = F.broadcast(_two_newest(wide_history))
    per = wide_history.join(runs, "run_date").groupBy(NAME).agg(
        F.max(F.when(F.col("_pos") == 2, F.col("percentile_rank_name"))).alias("percentile_before"),
        F.max(F.when(F.col("_pos") == 1, F.col("percentile_rank_name"))).alias("percentile_after"),
        F.max(F.when(F.col("_pos") == 2, 1).otherwise(0)).alias("_in_before"),
        F.max(F.when(F.col("_pos") == 1, 1).otherwise(0)).alias("_in_after"),
    ).where((F.col("_in_before") == 1) & (F.col("_in_after") == 1))
    moved = per.select(NAME, "percentile_before", "percentile_after",
                       (F.col("percentile_after") - F.col("percentile_before")).alias("change"))
    return moved.orderBy(F.abs("change").desc_nulls_last(), F.col(NAME).asc()).limit(top)


def top_names_latest_run(wide_history: DataFrame, top: int = 100) -> DataFrame:
    """Leaderboard of the most widely adopted names in the newest run."""
    newest = wide_history.agg(F.max("run_date").alias("run_date"))
    latest = wide_history.join(F.broadcast(newest), "run_date")
    per = latest.groupBy(NAME).agg(F.max("relative_distribution_name").alias("relative_distribution_name"))
    order = [F.col("relative_distribution_name").desc_nulls_last(), F.col(NAME).asc()]
    leaders = per.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                          NAME, "relative_distribution_name")


def stale_dependencies(long_history: DataFrame) -> DataFrame:
    """Ids whose newest record predates the newest run, with how many runs they missed."""
    dates = long_history.select("run_date").distinct()
    ranked = dates.select(F.col("run_date").alias("last_run_date"),
                          (F.row_number().over(Window.orderBy(F.col("run_date").desc())) - 1)
                          .cast("bigint").alias("runs_missed"))
    per_id = long_history.groupBy("dependency_id").agg(F.max("run_date").alias("last_run_date"))
    return (per_id.join(F.broadcast(ranked), "last_run_date")
                  .where(F.col("runs_missed") > 0)
                  .select("dependency_id", "last_run_date", "runs_missed"))


def snapshot_diff_latest(long_history: DataFrame) -> DataFrame:
    """Ids added, removed or recounted between the two newest runs of the long model."""
    runs = F.broadcast(_two_newest(long_history))
    per = long_history.join(runs, "run_date").groupBy("dependency_id").agg(
        F.max(F.when(F.col("_pos") == 2, F.col("project_count"))).alias("count_before"),
        F.max(F.when(F.col("_pos") == 1, F.col("project_count"))).alias("count_after"),
        F.max(F.when(F.col("_pos") == 2, 1).otherwise(0)).alias("_b"),
        F.max(F.when(F.col("_pos") == 1, 1).otherwise(0)).alias("_a"),
    )
    change = (F.when((F.col("_a") == 1) & (F.col("_b") == 0), "added")
               .when((F.col("_b") == 1) & (F.col("_a") == 0), "removed")
               .when(~F.col("count_before").eqNullSafe(F.col("count_after")), "changed")
               .otherwise("same"))
    return per.select("dependency_id", "count_before", "count_after", change.alias("change"))


# ---- monitoring --------------------------------------------------------------------

def history_id_span(long_history: DataFrame) -> DataFrame:
    """Per id: first and last run, number of runs, number of levels it appears at."""
    return long_history.groupBy("dependency_id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count_distinct("run_date").alias("run_count"),
        F.count_distinct("metric_level").alias("levels"),
    )


def snapshot_run_summary(long_history: DataFrame) -> DataFrame:
    """Per stored run: rows per level, distinct ids, total, NULL shares, duplicate rows."""
    rows = long_history.groupBy(*LONG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return rows.groupBy("run_date").agg(
        F.coalesce(F.sum(F.when(F.col("metric_level") == "name", F.col("_n"))), F.lit(0)).alias("name_rows"),
        F.coalesce(F.sum(F.when(F.col("metric_level") == "version", F.col("_n"))), F.lit(0))
         .alias("version_rows"),
        F.count_distinct("dependency_id").alias("distinct_ids"),
        F.max("total_project_count").alias("max_total"),
        F.coalesce(F.sum(F.when(F.col("relative_distribution").isNull(), F.col("_n"))), F.lit(0))
         .alias("null_share_rows"),
        F.sum(F.col("_n") - 1).alias("duplicate_rows"),
    )


def history_rerun_conflicts(long_history: DataFrame) -> DataFrame:
    """(level, id, run) keys stored more than once, with how many distinct value tuples."""
    keys = ["metric_level", "dependency_id", "run_date"]
    values = ["project_count", "total_project_count", "relative_distribution", "percentile_rank"]
    per_value = long_history.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy(*keys)
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("row_count") >= 2))


def compact_history(history: DataFrame) -> DataFrame:
    """The history without exact duplicate rows; differing rows are all kept."""
    return history.distinct()


def compact_stored_history(spark: SparkSession, path: str, schema: StructType, copies: str) -> None:
    """Replace the runs stored at ``path`` that have repeated rows by their distinct rows, one ``run_date`` at a time.

    Other runs keep their files. A replacement that a stop interrupted is
    completed first, from its copy under ``copies``.
    """
    finish_replacements(spark, schema, path, "run_date", copies)
    history = spark.read.schema(schema).parquet(path)
    repeated = history.groupBy(*history.columns).agg(F.count("*").alias("copies")).where("copies > 1")
    for date, in repeated.select("run_date").distinct().orderBy("run_date").collect():  # one value a stored run
        replace_rows(compact_history(history.where(F.col("run_date") == F.lit(date))), path, "run_date", copies)


def _close(a, b):
    """Equal within a relative 1e-9; NULL equals only NULL, and the result is never NULL."""
    near = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | F.coalesce(near, F.lit(False))


def compare_model_name_metrics(long_history: DataFrame, wide_history: DataFrame) -> DataFrame:
    """(run, name) pairs where the two models disagree on the name-level metrics.

    Each side becomes the set of distinct metric tuples per (run, name), a
    handful at most (one per rerun of the day); the sets are equal when each
    tuple has a match on the other side within a relative 1e-9.
    """
    lt = (long_history.where(F.col("metric_level") == "name")
          .select("run_date", F.col("dependency_id").alias(NAME),
                  F.struct(F.col("project_count").alias("c"), F.col("relative_distribution").alias("s"),
                           F.col("percentile_rank").alias("p")).alias("t"))
          .distinct().groupBy("run_date", NAME).agg(F.collect_list("t").alias("l")))
    wt = (wide_history
          .select("run_date", NAME,
                  F.struct(F.col("project_count_name").alias("c"), F.col("relative_distribution_name").alias("s"),
                           F.col("percentile_rank_name").alias("p")).alias("t"))
          .distinct().groupBy("run_date", NAME).agg(F.collect_list("t").alias("w")))
    both = lt.join(wt, ["run_date", NAME], "full")

    def same(x, y):
        return x["c"].eqNullSafe(y["c"]) & _close(x["s"], y["s"]) & _close(x["p"], y["p"])

    covered = (F.forall("l", lambda x: F.exists("w", lambda y: same(x, y)))
               & F.forall("w", lambda y: F.exists("l", lambda x: same(x, y))))
    agree = F.col("l").isNotNull() & F.col("w").isNotNull() & covered
    return both.where(~agree).select(
        "run_date", NAME, F.col("l").isNotNull().alias("in_long"), F.col("w").isNotNull().alias("in_wide"))


# ---- jobs over a folder of tables -------------------------------------------------

def _long(spark, d):
    return read_long_history(spark, table_path(d, "adoption_long_history"))


def _wide(spark, d):
    return read_wide_history(spark, table_path(d, "adoption_wide_history"))


def current_long_metrics_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "current_long_metrics")
    write_table(current_long_metrics(_long(spark, tables_dir)), target)
    return spark.read.parquet(target)


def current_wide_metrics_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "current_wide_metrics")
    write_table(current_wide_metrics(_wide(spark, tables_dir)), target)
    return spark.read.parquet(target)


def current_name_metrics_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "current_name_metrics")
    write_table(current_name_metrics(_wide(spark, tables_dir)), target)
    return spark.read.parquet(target)


def merge_current_wide_metrics_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "current_wide_merged")
    return merge_history_into_current(spark, _wide(spark, tables_dir), target)


def name_share_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_share_trend(_wide(spark, tables_dir))


def percentile_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return percentile_movers(_wide(spark, tables_dir))


def top_names_latest_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_names_latest_run(_wide(spark, tables_dir))


def stale_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_dependencies(_long(spark, tables_dir))


def snapshot_diff_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_diff_latest(_long(spark, tables_dir))


def history_id_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_id_span(_long(spark, tables_dir))


def snapshot_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_run_summary(_long(spark, tables_dir))


def history_rerun_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_rerun_conflicts(_long(spark, tables_dir))


def _compacted(history: DataFrame, schema: StructType, target: str) -> DataFrame:
    """Import ``history`` as a stored one, unless that is done, and compact it in place."""
    spark = history.sparkSession
    import_history(history, f"{target}/history")
    compact_stored_history(spark, f"{target}/history", schema, f"{target}/copies")
    return spark.read.schema(schema).parquet(f"{target}/history").select(*schema.names)


def compact_long_history_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _compacted(_long(spark, tables_dir), LONG, target or work_dir(spark, "compact_long_history"))


def compact_wide_history_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _compacted(_wide(spark, tables_dir), WIDE, target or work_dir(spark, "compact_wide_history"))


def compare_model_name_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_model_name_metrics(_long(spark, tables_dir), _wide(spark, tables_dir))


# ---- reference SQL (DuckDB dialect) over the same tables ---------------------------

CURRENT_LONG_METRICS_SQL = """
SELECT metric_level, dependency_id, project_count, total_project_count,
       relative_distribution, percentile_rank, run_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dependency_id ORDER BY run_date DESC,
        metric_level ASC NULLS LAST, relative_distribution DESC NULLS LAST,
        percentile_rank DESC NULLS LAST, project_count DESC, total_project_count DESC) AS rn
      FROM adoption_long_history) WHERE rn = 1
"""

_WIDE_ROW_ORDER = ("relative_distribution_name DESC NULLS LAST, percentile_rank_name DESC NULLS LAST, "
                   "relative_distribution_version DESC NULLS LAST, percentile_rank_version DESC NULLS LAST, "
                   "project_count_name DESC, project_count_version DESC")

CURRENT_WIDE_METRICS_SQL = f"""
SELECT run_date, dependency_name, dependency_version, project_count_name, relative_distribution_name,
       percentile_rank_name, project_count_version, relative_distribution_version, percentile_rank_version
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dependency_name, dependency_version
        ORDER BY run_date DESC, {_WIDE_ROW_ORDER}) AS rn
      FROM adoption_wide_history) WHERE rn = 1
"""

MERGE_CURRENT_WIDE_METRICS_SQL = CURRENT_WIDE_METRICS_SQL

CURRENT_NAME_METRICS_SQL = """
SELECT dependency_name, project_count_name, relative_distribution_name, percentile_rank_name, run_date
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dependency_name ORDER BY run_date DESC,
        relative_distribution_name DESC NULLS LAST, percentile_rank_name DESC NULLS LAST,
        project_count_name DESC) AS rn
      FROM adoption_wide_history) WHERE rn = 1
"""

NAME_SHARE_TREND_SQL = """
WITH p AS (SELECT dependency_name, run_date, MAX(relative_distribution_name) AS share
           FROM adoption_wide_history GROUP BY 1, 2)
SELECT dependency_name, run_date, share,
       LAG(run_date) OVER w AS prev_run_date,
       LAG(share) OVER w AS prev_share,
       share - LAG(share) OVER w AS change
FROM p WINDOW w AS (PARTITION BY dependency_name ORDER BY run_date)
"""

PERCENTILE_MOVERS_SQL = """
WITH d AS (SELECT run_date, ROW_NUMBER() OVER (ORDER BY run_date DESC) AS pos
           FROM (SELECT DISTINCT run_date FROM adoption_wide_history)),
d2 AS (SELECT * FROM d WHERE pos <= 2 AND (SELECT COUNT(*) FROM d) >= 2),
p AS (
  SELECT dependency_name,
         MAX(CASE WHEN pos = 2 THEN percentile_rank_name END) AS percentile_before,
         MAX(CASE WHEN pos = 1 THEN percentile_rank_name END) AS percentile_after,
         MAX(CASE WHEN pos = 2 THEN 1 ELSE 0 END) AS b, MAX(CASE WHEN pos = 1 THEN 1 ELSE 0 END) AS a
  FROM adoption_wide_history JOIN d2 USING (run_date) GROUP BY 1)
SELECT dependency_name, percentile_before, percentile_after, percentile_after - percentile_before AS change
FROM p WHERE a = 1 AND b = 1
ORDER BY abs(percentile_after - percentile_before) DESC NULLS LAST, dependency_name
LIMIT 20
"""

TOP_NAMES_LATEST_RUN_SQL = """
WITH p AS (SELECT dependency_name, MAX(relative_distribution_name) AS relative_distribution_name
           FROM adoption_wide_history
           WHERE run_date = (SELECT MAX(run_date) FROM adoption_wide_history) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY relative_distribution_name DESC NULLS LAST, dependency_name) AS INTEGER)
         AS position, dependency_name, relative_distribution_name
FROM p ORDER BY position LIMIT 100
"""

STALE_DEPENDENCIES_SQL = """
WITH d AS (SELECT run_date, CAST(ROW_NUMBER() OVER (ORDER BY run_date DESC) - 1 AS BIGINT) AS runs_missed
           FROM (SELECT DISTINCT run_date FROM adoption_long_history)),
i AS (SELECT dependency_id, MAX(run_date) AS last_run_date FROM adoption_long_history GROUP BY 1)
SELECT i.dependency_id, i.last_run_date, d.runs_missed
FROM i JOIN d ON d.run_date = i.last_run_date WHERE d.runs_missed > 0
"""

SNAPSHOT_DIFF_LATEST_SQL = """
WITH d AS (SELECT run_date, ROW_NUMBER() OVER (ORDER BY run_date DESC) AS pos
           FROM (SELECT DISTINCT run_date FROM adoption_long_history)),
d2 AS (SELECT * FROM d WHERE pos <= 2 AND (SELECT COUNT(*) FROM d) >= 2),
p AS (
  SELECT dependency_id,
         MAX(CASE WHEN pos = 2 THEN project_count END) AS count_before,
         MAX(CASE WHEN pos = 1 THEN project_count END) AS count_after,
         MAX(CASE WHEN pos = 2 THEN 1 ELSE 0 END) AS b, MAX(CASE WHEN pos = 1 THEN 1 ELSE 0 END) AS a
  FROM adoption_long_history JOIN d2 USING (run_date) GROUP BY 1)
SELECT dependency_id, count_before, count_after,
       CASE WHEN a = 1 AND b = 0 THEN 'added' WHEN b = 1 AND a = 0 THEN 'removed'
            WHEN count_before IS DISTINCT FROM count_after THEN 'changed' ELSE 'same' END AS change
FROM p
"""

HISTORY_ID_SPAN_SQL = """
SELECT dependency_id, MIN(run_date) AS first_run_date, MAX(run_date) AS last_run_date,
       CAST(COUNT(DISTINCT run_date) AS BIGINT) AS run_count,
       CAST(COUNT(DISTINCT metric_level) AS BIGINT) AS levels
FROM adoption_long_history GROUP BY 1
"""

SNAPSHOT_RUN_SUMMARY_SQL = """
WITH r AS (SELECT metric_level, dependency_id, project_count, total_project_count,
                  relative_distribution, percentile_rank, run_date, COUNT(*) AS n
           FROM adoption_long_history GROUP BY ALL)
SELECT run_date,
       CAST(COALESCE(SUM(CASE WHEN metric_level = 'name' THEN n END), 0) AS BIGINT) AS name_rows,
       CAST(COALESCE(SUM(CASE WHEN metric_level = 'version' THEN n END), 0) AS BIGINT) AS version_rows,
       CAST(COUNT(DISTINCT dependency_id) AS BIGINT) AS distinct_ids,
       MAX(total_project_count) AS max_total,
       CAST(COALESCE(SUM(CASE WHEN relative_distribution IS NULL THEN n END), 0) AS BIGINT) AS null_share_rows,
       CAST(SUM(n - 1) AS BIGINT) AS duplicate_rows
FROM r GROUP BY run_date
"""

HISTORY_RERUN_CONFLICTS_SQL = """
WITH v AS (SELECT metric_level, dependency_id, run_date, project_count, total_project_count,
                  relative_distribution, percentile_rank, COUNT(*) AS n
           FROM adoption_long_history GROUP BY ALL)
SELECT metric_level, dependency_id, run_date, CAST(SUM(n) AS BIGINT) AS row_count,
       CAST(COUNT(*) AS BIGINT) AS distinct_values
FROM v GROUP BY 1, 2, 3 HAVING SUM(n) >= 2
"""

COMPACT_LONG_HISTORY_SQL = "SELECT DISTINCT * FROM adoption_long_history"

COMPACT_WIDE_HISTORY_SQL = "SELECT DISTINCT * FROM adoption_wide_history"

_SAME = """l.c IS NOT DISTINCT FROM w.c
  AND ((l.s IS NULL AND w.s IS NULL) OR abs(l.s - w.s) <= 1e-9 * greatest(abs(l.s), abs(w.s)))
  AND ((l.p IS NULL AND w.p IS NULL) OR abs(l.p - w.p) <= 1e-9 * greatest(abs(l.p), abs(w.p)))"""

COMPARE_MODEL_NAME_METRICS_SQL = f"""
WITH l AS (SELECT DISTINCT run_date, dependency_id AS dependency_name, project_count AS c,
                  relative_distribution AS s, percentile_rank AS p
           FROM adoption_long_history WHERE metric_level = 'name'),
w AS (SELECT DISTINCT run_date, dependency_name, project_count_name AS c,
             relative_distribution_name AS s, percentile_rank_name AS p FROM adoption_wide_history),
bad AS (
  SELECT run_date, dependency_name FROM l WHERE NOT EXISTS (
    SELECT 1 FROM w WHERE w.run_date = l.run_date AND w.dependency_name = l.dependency_name AND {_SAME})
  UNION
  SELECT run_date, dependency_name FROM w WHERE NOT EXISTS (
    SELECT 1 FROM l WHERE l.run_date = w.run_date AND l.dependency_name = w.dependency_name AND {_SAME}))
SELECT b.run_date, b.dependency_name,
       EXISTS (SELECT 1 FROM l WHERE l.run_date = b.run_date AND l.dependency_name = b.dependency_name) AS in_long,
       EXISTS (SELECT 1 FROM w WHERE w.run_date = b.run_date AND w.dependency_name = b.dependency_name) AS in_wide
FROM bad b
"""
