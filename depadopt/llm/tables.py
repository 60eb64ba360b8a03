"""Work tables that cut a long plan: written once to the shared folder, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from depadopt.storage import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    Later steps read the finished files, so an executor lost afterwards costs
    no recomputation, and each step reads only the columns it needs.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
