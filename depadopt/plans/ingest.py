"""Loading raw JSON drops into the document table, and refreshing the wide model with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.functions import stamp_run_date
from depadopt.functions.columns import utc_today
from depadopt.plans.snapshots import DEFAULT_RUN_DATE, store_wide_snapshot, usage_of, wide_from_usage
from depadopt.schemas import WIDE_COLUMNS
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.drops import DELIVERY, append_new, delivered_documents, quarantined_drops, read_drops
from depadopt.sources.history import read_wide_history
from depadopt.storage import table_path, work_dir


def ingest_drops(drops: DataFrame, documents_target: str, quarantine_target: str) -> DataFrame:
    """Quarantine invalid drops and append the loaded ones to the document table.

    Both appends skip what is already stored, so rerunning after a stop neither
    loses nor duplicates a drop, and a line that is delivered again later stays
    one document. Returns the loaded document table.
    """
    append_new(quarantined_drops(drops), quarantine_target, ["drop_id"])
    return append_new(delivered_documents(drops), documents_target, DELIVERY).select("drop_id", "sbom")


def ingest_sbom_drops_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "drop_documents")
    drops = read_drops(spark, table_path(tables_dir, "sbom_drops"))
    return ingest_drops(drops, f"{target}/documents", f"{target}/quarantine")


def quarantine_sbom_drops_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "drop_quarantine")
    drops = read_drops(spark, table_path(tables_dir, "sbom_drops"))
    return append_new(quarantined_drops(drops), target, ["drop_id"])


def refresh_adoption_with_drops_job(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, target: str | None = None
) -> DataFrame:
    """Ingest the valid drops, then store the wide snapshot over documents and drops together."""
    run_date = run_date or utc_today()
    target = target or work_dir(spark, "refresh_with_drops")
    drops = read_drops(spark, table_path(tables_dir, "sbom_drops"))
    loaded = ingest_drops(drops, f"{target}/drop_documents", f"{target}/quarantine")
    docs = read_sbom_documents(spark, table_path(tables_dir, "sbom_documents")).select("sbom")
    corpus = docs.unionByName(loaded.select("sbom"))
    usage = usage_of(corpus, materialize=True)
    history = f"{target}/adoption_wide_history"
    store_wide_snapshot(wide_from_usage(usage, run_date, materialize=True), history, known_nonempty=not usage.isEmpty())
    return (read_wide_history(spark, history)
            .where(F.col("run_date") == stamp_run_date(run_date)).select(*WIDE_COLUMNS))
