"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from measured sizes, splits skewed join
partitions and coalesces small shuffle partitions, so a generous static
partition count serves both small and very large runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def build_session(app_name: str = "depadopt", shuffle_partitions: int = 4000, **extra: str) -> SparkSession:
    """A session with the recommended settings; ``extra`` entries override them.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from; size it so one partition of the largest shuffle (the distinct
    usage triples) fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)})
    conf.update({k.replace("__", "."): v for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
