"""Lookup requests: single keys, key lists, and tables of queued batch requests.

A queued request holds arrays of keys. The helpers below turn them into key
tables (one row per request and key) with per-row array functions, so no
request is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.schemas import REQUESTS


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUESTS).parquet(path)


def as_key_list(keys: str | Iterable[str] | None) -> list[str]:
    """A bare string is one key, never a sequence of characters."""
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def zip_pairs(names: str | Sequence[str], versions: str | Sequence[str] | None) -> list[tuple[str, str]]:
    """Pair names and versions by position after checking that the lengths agree."""
    names = as_key_list(names)
    versions = as_key_list(versions)
    if len(names) != len(versions):
        raise ValueError(
            f"versions must align with names: got {len(names)} names and {len(versions)} versions")
    return list(zip(names, versions))


def _non_null(arr: Column) -> Column:
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))


def versions_size() -> Column:
    return F.coalesce(F.array_size("dependency_versions"), F.lit(0))


def names_size() -> Column:
    return F.coalesce(F.array_size("dependency_names"), F.lit(0))


def id_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("target") == "long")


def wide_request_kind() -> Column:
    """``names`` for a name-only request, ``pairs`` for aligned pairs, else ``rejected``."""
    return (F.when(versions_size() == 0, F.lit("names"))
             .when(versions_size() == names_size(), F.lit("pairs"))
             .otherwise(F.lit("rejected")))


def wide_requests(requests: DataFrame) -> DataFrame:
    """Requests on the wide history, tagged with their ``kind``."""
    return requests.where(F.col("target") == "wide").withColumn("kind", wide_request_kind())


def id_request_keys(requests: DataFrame) -> DataFrame:
    """(request_id, dependency_id): distinct non-NULL ids of each id request."""
    return id_requests(requests).select(
        "request_id", F.explode(_non_null(F.col("dependency_ids"))).alias("dependency_id"))


def name_request_keys(requests: DataFrame) -> DataFrame:
    """(request_id, dependency_name) of name-only requests, distinct per request."""
    return (wide_requests(requests).where(F.col("kind") == "names")
            .select("request_id", F.explode(_non_null(F.col("dependency_names"))).alias("dependency_name")))


def pair_request_keys(requests: DataFrame) -> DataFrame:
    """(request_id, dependency_name, dependency_version) of aligned pair requests.

    Names and versions are joined by position, never as a cross product;
    pairs with a NULL member are dropped; a pair repeated in one request
    counts once.
    """
    zipped = F.arrays_zip(F.col("dependency_names").alias("n"), F.col("dependency_versions").alias("v"))
    pairs = F.array_distinct(F.filter(zipped, lambda p: p["n"].isNotNull() & p["v"].isNotNull()))
    return (wide_requests(requests).where(F.col("kind") == "pairs")
            .select("request_id", F.explode(pairs).alias("p"))
            .select("request_id",
                    F.col("p.n").alias("dependency_name"),
                    F.col("p.v").alias("dependency_version")))


def requested_ids(requests: DataFrame) -> DataFrame:
    return id_request_keys(requests).select("dependency_id").distinct()


def requested_names(requests: DataFrame) -> DataFrame:
    return name_request_keys(requests).select("dependency_name").distinct()


def requested_pairs(requests: DataFrame) -> DataFrame:
    return pair_request_keys(requests).select("dependency_name", "dependency_version").distinct()
