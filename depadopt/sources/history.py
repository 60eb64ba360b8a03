"""Dated snapshot histories of the long and wide adoption models."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depadopt.schemas import LONG, WIDE
from depadopt.storage import existing_partitions, is_finished, mark_finished, shared_dir


def read_long_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored run of the long model; ``run_date`` may be a partition folder."""
    return spark.read.schema(LONG).parquet(path)


def read_wide_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored run of the wide model."""
    return spark.read.schema(WIDE).parquet(path)


def write_partitions(df: DataFrame, target: str, column: str = "run_date") -> None:
    """Replace the ``column`` partitions present in ``df``; leave the others alone.

    Dynamic partition overwrite commits the job as a whole, so a rerun for the
    same date leaves exactly one copy and a failed run leaves the old rows.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(target))


def replace_rows(df: DataFrame, target: str, column: str | None, copies: str) -> None:
    """Replace the ``column`` partitions present in ``df``, or the whole table without one; a stop loses nothing.

    Spark deletes the old files before it moves the new ones into place. So
    the rows are first written to a folder of their own under ``copies``, from
    which ``finish_replacements`` completes what a stop interrupts. ``df`` may
    read the table that it replaces. There must be one writer at a time.
    """
    copy = f"{copies}/copy={uuid.uuid4().hex}"
    df.write.parquet(f"{copy}/rows")
    _replace_from(df.sparkSession, copy, df.schema, target, column)
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)  # made above
    path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _replace_from(spark: SparkSession, copy: str, schema: StructType, target: str, column: str | None) -> None:
    rows = spark.read.schema(schema).parquet(f"{copy}/rows")
    write_partitions(rows, target, column) if column else write_table(rows, target)
    mark_finished(spark, f"{copy}/replaced")


def finish_replacements(spark: SparkSession, schema: StructType, target: str, column: str | None, copies: str) -> None:
    """Complete the replacements that an earlier run began: those whose copy is whole but not yet in place."""
    for name in existing_partitions(spark, copies, "copy"):
        copy = f"{copies}/copy={name}"
        if is_finished(spark, f"{copy}/rows") and not is_finished(spark, f"{copy}/replaced"):
            _replace_from(spark, copy, schema, target, column)


def import_history(history: DataFrame, target: str) -> None:
    """Copy a history into ``run_date`` partitions at ``target``, unless an earlier import has finished."""
    if not is_finished(history.sparkSession, target):
        write_partitions(history, target)


def write_snapshot(df: DataFrame, target: str, order_by: list | None = None,
                   known_nonempty: bool = False) -> DataFrame:
    """Store one or more runs of a model as ``run_date`` partitions of a history.

    An empty snapshot is rejected, because a dynamic overwrite with no rows
    would silently keep the old partition. Unless the caller already knows
    the snapshot has rows, it is checkpointed first (to the shared checkpoint
    folder) so the check and the write read the materialised rows instead of
    recomputing the aggregation. Rows are stored in ``order_by`` order within
    each run.
    """
    snap = df
    if not known_nonempty:
        shared_dir(df.sparkSession)
        snap = df.checkpoint(eager=True)
        if snap.isEmpty():
            raise ValueError("refusing to store an empty snapshot")
    if order_by:
        snap = snap.orderBy("run_date", *order_by)
    write_partitions(snap, target)
    return snap


def write_table(df: DataFrame, target: str) -> None:
    """Write a whole table, replacing any earlier copy at ``target``."""
    df.write.mode("overwrite").parquet(target)
