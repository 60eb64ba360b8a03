"""From nested documents to project-to-dependency edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_packages(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``sbom.packages``.

    A lateral unnest: a NULL document or a NULL or empty list gives no rows,
    a NULL element gives a row whose ``pkg`` is NULL. ``keep`` names extra
    top-level columns to carry along.
    """
    return docs.select(
        *keep,
        F.col("sbom.documentNamespace").alias("project_id"),
        F.explode("sbom.packages").alias("pkg"),
    )


def project_edges(exploded: DataFrame, *keep: str) -> DataFrame:
    """Rename the nested package fields to edge columns."""
    return exploded.select(
        *keep,
        "project_id",
        F.col("pkg.name").alias("dependency_name"),
        F.col("pkg.versionInfo").alias("dependency_version"),
    )


def filter_named(edges: DataFrame) -> DataFrame:
    """Drop packages without a name (NULL elements included)."""
    return edges.where(F.col("dependency_name").isNotNull())


def filter_versioned(edges: DataFrame) -> DataFrame:
    """Keep edges whose version is known."""
    return edges.where(F.col("dependency_version").isNotNull())


def flatten_edges(docs: DataFrame, *keep: str) -> DataFrame:
    """Named package rows of every document, repeats kept, values copied exactly.

    The edge table is a bag: a package listed twice, or a reloaded document,
    gives two rows. Projects may be NULL; their packages still count as rows.
    """
    return filter_named(project_edges(explode_packages(docs, *keep), *keep))
