"""Exact distinct-project counts at every level, from one shared shuffle.

Every count in the models is ``count(DISTINCT project)`` over package rows.
Instead of letting each level re-scan the documents, the edges are first
reduced to distinct (name, version, project) triples. That aggregation is
combined map-side, so rescans of one huge project collapse before the
shuffle, and it hashes on the project too, so a package used by most
projects is spread over all partitions. Every level then aggregates the
(much smaller) triples; Spark reuses the one exchange for all consumers of
the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depadopt.functions import fill_unknown_version
from depadopt.functions.columns import UNKNOWN_VERSION

NAME = "dependency_name"
VERSION = "dependency_version"
PROJECT = "project_id"


def distinct_usage(edges: DataFrame) -> DataFrame:
    """Distinct (name, version, project) triples; NULL versions and projects kept."""
    return edges.select(NAME, VERSION, PROJECT).distinct()


def count_projects(usage: DataFrame) -> DataFrame:
    """One row: distinct non-NULL projects among the package rows."""
    return usage.agg(F.count_distinct(PROJECT).alias("total_project_count"))


def count_by_name(usage: DataFrame, out: str = "project_count") -> DataFrame:
    """Distinct non-NULL projects per name, whatever the version.

    A name seen only with NULL projects gets a count of 0.
    """
    per_name = usage.select(NAME, PROJECT).distinct()
    return per_name.groupBy(NAME).agg(F.count(PROJECT).alias(out))


def count_by_known_version(usage: DataFrame, out: str = "project_count") -> DataFrame:
    """Distinct projects per (name, non-NULL version)."""
    return (usage.where(F.col(VERSION).isNotNull())
                 .groupBy(NAME, VERSION)
                 .agg(F.count(PROJECT).alias(out)))


def count_by_filled_version(usage: DataFrame, out: str = "project_count") -> DataFrame:
    """Distinct projects per (name, version) with NULL versions bucketed as ``(unknown)``.

    The triples are distinct already, so only the bucket, where NULL and the
    literal version meet, can hold a project twice. All other versions are
    counted before the shuffle.
    """
    filled = usage.select(NAME, fill_unknown_version(VERSION).alias(VERSION), PROJECT)
    in_bucket = F.col(VERSION) == UNKNOWN_VERSION
    return filled.groupBy(NAME, VERSION).agg(
        (F.count(F.when(~in_bucket, F.col(PROJECT))) + F.count_distinct(F.when(in_bucket, F.col(PROJECT)))).alias(out))


def attach_total(counts: DataFrame, total: DataFrame) -> DataFrame:
    """Add the one-row total to every count row (a broadcast nested-loop join of one row)."""
    return counts.crossJoin(F.broadcast(total))
