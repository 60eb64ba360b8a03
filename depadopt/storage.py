"""Where jobs keep their intermediate and output tables.

On a cluster the only safe scratch space is the shared folder named by
``spark.checkpoint.dir``; jobs read it from the session. Only a local session
without that setting, whose tasks share one file system, gets a temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach "
                "before running jobs that checkpoint or write work tables"
            )
        # A single-machine session: driver and executors share one file system.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depadopt-checkpoint-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/depadopt-work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, so that no later use computes it again."""
    target = work_dir(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def existing_partitions(spark: SparkSession, target: str, column: str = "run_date",
                        finished: bool = False) -> list[str]:
    """Values of ``column=<value>`` partition folders committed under ``target``.

    Only folder names are listed, so this costs one directory listing, not a
    scan. With ``finished``, each folder is a table of its own and counts only
    once its write has completed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    prefix = column + "="
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and (
                not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(name[len(prefix):])
    return sorted(out)


def path_exists(spark: SparkSession, target: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    return bool(path.getFileSystem(conf).exists(path))


def is_finished(spark: SparkSession, target: str) -> bool:
    """Whether a write to ``target`` has completed."""
    return path_exists(spark, f"{target}/_SUCCESS")


def mark_finished(spark: SparkSession, target: str) -> None:
    """Leave an empty, finished table at ``target`` as a record that a step is done."""
    spark.range(0).write.mode("overwrite").parquet(target)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a glob matching one file.

    Streaming file sources watch folders; a table stored as a single file is
    addressed through a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
