"""Streaming jobs over arriving SBOM drops and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depadopt.operators.counting import distinct_usage
from depadopt.operators.edges import flatten_edges
from depadopt.plans.history_reports import current_long_metrics
from depadopt.plans.lookups import answer_id_requests
from depadopt.plans.snapshots import DEFAULT_RUN_DATE, name_ranking_from_usage, usage_of, wide_from_usage
from depadopt.schemas import DROPS, EDGES, LOADED_DROP, REQUESTS, WIDE_COLUMNS
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.drops import DELIVERY, classify_drops, delivered_documents, quarantined_drops
from depadopt.sources.history import read_long_history, read_wide_history, write_partitions, write_snapshot, write_table
from depadopt.storage import path_exists, stream_path, table_path, work_dir


def read_drop_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DROPS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows written by micro-batches so far. The schema is given, as there may be no row yet."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(target)


def _stored_before(spark: SparkSession, target: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """Rows committed by earlier micro-batches; a replayed batch never sees its own output."""
    if not path_exists(spark, target):
        return None
    return _stored(spark, target, schema).where(F.col("batch_id") < batch_id)


def ingest_batch(documents_target: str, quarantine_target: str):
    """foreachBatch body: quarantine invalid drops, load each delivery once.

    Drops arrive in received order, so a delivery already loaded by an
    earlier batch is a redelivery and is skipped, however late it comes.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_partitions(quarantined_drops(batch).withColumn("batch_id", F.lit(batch_id)),
                         quarantine_target, "batch_id")
        fresh = delivered_documents(batch)
        earlier = _stored_before(spark, documents_target, fresh.schema, batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier.select(*DELIVERY), DELIVERY, "left_anti")
        write_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), documents_target, "batch_id")
    return apply


def stream_sbom_drops(drops: DataFrame, target: str, available_now: bool = True):
    """Continuously load drops into ``target/documents``; invalid ones go to ``target/quarantine``."""
    writer = drops.writeStream.foreachBatch(ingest_batch(f"{target}/documents", f"{target}/quarantine"))
    return _run(writer, f"{target}/_checkpoint", available_now)


def loaded_documents(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, f"{target}/documents", LOADED_DROP).select("drop_id", "sbom")


def stream_name_adoption(drops: DataFrame, target: str, available_now: bool = True):
    """Running distinct-project count per name over the valid drops seen so far.

    Distinct (name, project) pairs are kept as streaming deduplication
    state, so redeliveries and repeated packages never count twice and the
    state survives restarts in the checkpoint; the per-name counts are
    rewritten whole after each batch.
    """
    valid = classify_drops(drops).where(F.col("reason").isNull())
    docs = valid.select("sbom")
    pairs = (flatten_edges(docs).select("dependency_name", "project_id")
             .dropDuplicates(["dependency_name", "project_id"]))
    counts = pairs.groupBy("dependency_name").agg(F.count("project_id").alias("project_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/counts")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, f"{target}/_checkpoint", available_now)


def _append_new_usage(batch: DataFrame, usage_target: str, batch_id: int) -> None:
    valid = classify_drops(batch).where(F.col("reason").isNull())
    docs = valid.select("sbom")
    fresh = distinct_usage(flatten_edges(docs))
    earlier = _stored_before(batch.sparkSession, usage_target, fresh.schema, batch_id)
    if earlier is not None:
        keys = ["dependency_name", "dependency_version", "project_id"]
        fresh = _null_safe_anti(fresh, earlier.select(*keys), keys)
    write_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), usage_target, "batch_id")


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_anti")


def stream_wide_snapshot(drops: DataFrame, target: str, run_date=DEFAULT_RUN_DATE,
                         available_now: bool = True):
    """Wide adoption metrics over the valid drops seen so far, refreshed per batch.

    New distinct (name, version, project) triples are appended per batch as
    the stream's durable state; the snapshot is then recomputed from the
    triples, because one new project changes every share and rank.
    """
    usage_target = f"{target}/usage"
    history = f"{target}/adoption_wide_history"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_new_usage(batch, usage_target, batch_id)
        usage = _stored(spark, usage_target, EDGES).select(*EDGES.names)
        if not usage.isEmpty():  # no valid drop so far
            write_snapshot(wide_from_usage(usage, run_date), history)

    return _run(drops.writeStream.foreachBatch(apply), f"{target}/_checkpoint", available_now)


def live_adoption_per_batch(base_usage: DataFrame, drops: DataFrame, target: str,
                            available_now: bool = True):
    """After each batch of drops, publish name shares and ranks over documents plus drops.

    ``base_usage`` holds the distinct triples of the loaded documents;
    arriving drops add theirs. Each batch's ranking is stored as partition
    ``batch_id=N`` of ``target/published``, so a dashboard reads the newest.
    """
    usage_target = f"{target}/usage"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_new_usage(batch, usage_target, batch_id)
        usage = base_usage.unionByName(_stored(spark, usage_target, EDGES).select(*EDGES.names)).distinct()
        ranking = name_ranking_from_usage(usage).withColumn("batch_id", F.lit(batch_id))
        write_partitions(ranking, f"{target}/published", "batch_id")

    return _run(drops.writeStream.foreachBatch(apply), f"{target}/_checkpoint", available_now)


def stream_request_answers(long_history: DataFrame, requests: DataFrame, target: str,
                           available_now: bool = True):
    """Answer id requests as they arrive against the stored long history.

    The history is reduced to each id's newest row once, when the stream
    starts, so that no batch scans all runs.
    """
    spark = requests.sparkSession
    current = work_dir(spark, "current_long")
    write_table(current_long_metrics(long_history), current)
    newest = read_long_history(spark, current)

    def apply(batch: DataFrame, batch_id: int) -> None:
        answers = answer_id_requests(newest, batch).withColumn("batch_id", F.lit(batch_id))
        write_partitions(answers, f"{target}/answers", "batch_id")

    return _run(requests.writeStream.foreachBatch(apply), f"{target}/_checkpoint", available_now)


# ---- jobs over a folder of tables -------------------------------------------------

def _drops(spark, d):
    return read_drop_stream(spark, table_path(d, "sbom_drops"))


def stream_sbom_drops_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "stream_sbom_drops")
    stream_sbom_drops(_drops(spark, tables_dir), target)
    return loaded_documents(spark, target)


def stream_name_adoption_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "stream_name_adoption")
    stream_name_adoption(_drops(spark, tables_dir), target)
    return spark.read.parquet(f"{target}/counts")


def stream_wide_snapshot_job(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                             target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "stream_wide_snapshot")
    stream_wide_snapshot(_drops(spark, tables_dir), target, run_date)
    return read_wide_history(spark, f"{target}/adoption_wide_history").select(*WIDE_COLUMNS)


def live_adoption_per_batch_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "live_adoption")
    docs = read_sbom_documents(spark, table_path(tables_dir, "sbom_documents"))
    live_adoption_per_batch(usage_of(docs, materialize=True), _drops(spark, tables_dir), target)
    return spark.read.parquet(f"{target}/published")


def stream_request_answers_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or work_dir(spark, "stream_request_answers")
    history = read_long_history(spark, table_path(tables_dir, "adoption_long_history"))
    stream_request_answers(history, read_request_stream(spark, table_path(tables_dir, "metric_requests")), target)
    return spark.read.parquet(f"{target}/answers").drop("batch_id")
