"""The nightly run: new drops, both adoption models and the current metrics, for one date."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.functions.columns import utc_today
from depadopt.operators.counting import count_by_name, count_projects, distinct_usage
from depadopt.operators.edges import flatten_edges
from depadopt.plans.history_reports import current_wide_metrics
from depadopt.plans.ingest import ingest_drops
from depadopt.plans.snapshots import long_from_usage, long_order, wide_from_usage, wide_order
from depadopt.schemas import EDGES, LONG, LONG_COLUMNS, WIDE, WIDE_COLUMNS
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.drops import read_drops
from depadopt.sources.history import (
    finish_replacements, import_history, read_long_history, read_wide_history, replace_rows)
from depadopt.storage import existing_partitions, is_finished, mark_finished, table_path, work_dir


def unfinished_run(spark: SparkSession, runs: str) -> str:
    """Folder of the run that an earlier call left unfinished, or of a new one."""
    for name in existing_partitions(spark, runs, "run"):
        if not is_finished(spark, f"{runs}/run={name}/finished"):
            return f"{runs}/run={name}"
    return f"{runs}/run={uuid.uuid4().hex}"


def refresh_metrics(docs: DataFrame, drops: DataFrame, target: str, run_date) -> DataFrame:
    """Load new drops, store both models' runs of ``run_date`` and publish the newest row of every package version.

    ``target`` holds the tables: ``drop_documents``, ``drop_quarantine``,
    ``adoption_long_history``, ``adoption_wide_history`` and
    ``current_wide_metrics``, which is returned. A run replaces its date in the
    histories and leaves other dates alone.

    Every finished step is on record under ``target/nightly_runs``. After a
    stop the next call for the same date resumes with the first step that is
    not, from the same package usage, so both models always describe the same
    documents. Once all steps are done, a new call starts a new run. There must
    be one run at a time.
    """
    spark = docs.sparkSession
    run = unfinished_run(spark, f"{target}/nightly_runs/{run_date}")
    long_history, wide_history, current = (
        f"{target}/{t}" for t in ("adoption_long_history", "adoption_wide_history", "current_wide_metrics"))

    def load_drops() -> None:
        ingest_drops(drops, f"{target}/drop_documents", f"{target}/drop_quarantine")

    def collect_usage() -> None:
        loaded = spark.read.schema(docs.select("sbom").schema).parquet(f"{target}/drop_documents")
        distinct_usage(flatten_edges(docs.select("sbom").unionByName(loaded))).write.mode("overwrite").parquet(f"{run}/usage")
        if read_usage().isEmpty():
            raise ValueError("no document lists a named package, so there is nothing to store")

    def read_usage() -> DataFrame:
        return spark.read.schema(EDGES).parquet(f"{run}/usage").select("dependency_name", "dependency_version", "project_id")

    def counted_once(count: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``count`` of the usage, stored by the first model that needs it and read by the other."""
        counts, path = count(read_usage()), f"{run}/{count.__name__}"
        if not is_finished(spark, path):
            counts.write.mode("overwrite").parquet(path)
        return spark.read.schema(counts.schema).parquet(path)

    def model(from_usage: Callable[..., DataFrame]) -> DataFrame:
        return from_usage(read_usage(), run_date, materialize=True,
                          names=counted_once(count_by_name), total=counted_once(count_projects))

    def store_long() -> None:
        finish_replacements(spark, LONG, long_history, "run_date", f"{run}/long")
        replace_rows(model(long_from_usage).select(*LONG_COLUMNS).orderBy(*long_order()),
                     long_history, "run_date", f"{run}/long")

    def store_wide() -> None:
        finish_replacements(spark, WIDE, wide_history, "run_date", f"{run}/wide")
        replace_rows(model(wide_from_usage).select(*WIDE_COLUMNS).orderBy(*wide_order()),
                     wide_history, "run_date", f"{run}/wide")

    def publish_current() -> None:
        replace_rows(current_wide_metrics(read_wide_history(spark, wide_history)), current, None, f"{run}/current")

    steps: list[Callable[[], None]] = [load_drops, collect_usage, store_long, store_wide, publish_current]
    for step in steps:
        if not is_finished(spark, f"{run}/{step.__name__}"):
            step()
            mark_finished(spark, f"{run}/{step.__name__}")
    mark_finished(spark, f"{run}/finished")
    return read_wide_history(spark, current).select(*WIDE_COLUMNS)


def nightly_metrics_refresh_job(spark: SparkSession, tables_dir: str, run_date=None, target: str | None = None) -> DataFrame:
    """One nightly run for ``run_date`` (by default today in UTC), on copies of the stored histories."""
    target = target or work_dir(spark, "nightly_metrics")
    import_history(read_long_history(spark, table_path(tables_dir, "adoption_long_history")), f"{target}/adoption_long_history")
    import_history(read_wide_history(spark, table_path(tables_dir, "adoption_wide_history")), f"{target}/adoption_wide_history")
    return refresh_metrics(read_sbom_documents(spark, table_path(tables_dir, "sbom_documents")),
                           read_drops(spark, table_path(tables_dir, "sbom_drops")), target, run_date or utc_today())
