"""The most recent row per key of a snapshot history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    history: DataFrame,
    keys: Sequence[str],
    ties: Sequence[Column] = (),
    date_col: str = "run_date",
) -> DataFrame:
    """Keep, per key, one row of the key's newest ``date_col``.

    "Newest" is per key: a key missing from the latest run keeps its older
    row. ``ties`` order rows that share the newest date, so the pick is
    repeatable. A row-number filter of 1 is planned as a window group limit,
    which also trims each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc(), *ties)
    return (history.withColumn("_rn", F.row_number().over(w))
                   .where(F.col("_rn") == 1)
                   .drop("_rn"))


def latest_dates(history: DataFrame, n: int = 2, date_col: str = "run_date") -> DataFrame:
    """The ``n`` newest distinct dates with their position (1 = newest).

    The window runs over distinct run dates only, one row per stored run.
    """
    dates = history.select(date_col).distinct()
    w = Window.orderBy(F.col(date_col).desc())
    return dates.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
