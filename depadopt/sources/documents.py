"""The loaded SBOM document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depadopt.schemas import documents_schema


def read_sbom_documents(spark: SparkSession, path: str, full: bool = False) -> DataFrame:
    """Read documents with an explicit schema, never an inferred one.

    The default narrow schema asks Parquet for the namespace and the two
    package fields only, so the other nested leaves are never decoded.
    """
    return spark.read.schema(documents_schema(full)).parquet(path)
