"""Explicit schemas of every table the package reads or writes."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

# The two package fields the adoption models read. Requesting only these
# leaves lets the Parquet reader skip the other package columns.
PACKAGE_FIELDS = T.StructType([T.StructField("name", S), T.StructField("versionInfo", S)])

# The document as the models see it.
SBOM_CORE = T.StructType([
    T.StructField("documentNamespace", S),
    T.StructField("packages", T.ArrayType(PACKAGE_FIELDS)),
])

FULL_PACKAGE = T.StructType([
    T.StructField("SPDXID", S),
    T.StructField("name", S),
    T.StructField("versionInfo", S),
    T.StructField("supplier", S),
    T.StructField("downloadLocation", S),
    T.StructField("licenseConcluded", S),
])

FULL_SBOM = T.StructType([
    T.StructField("spdxVersion", S),
    T.StructField("SPDXID", S),
    T.StructField("name", S),
    T.StructField("documentNamespace", S),
    T.StructField("creationInfo", T.StructType([
        T.StructField("created", S),
        T.StructField("creators", T.ArrayType(S)),
    ])),
    T.StructField("packages", T.ArrayType(FULL_PACKAGE)),
])


def documents_schema(full: bool = False) -> T.StructType:
    """Schema of the loaded document table; the narrow form prunes nested leaves."""
    return T.StructType([
        T.StructField("doc_id", L),
        T.StructField("sbom", FULL_SBOM if full else SBOM_CORE),
        T.StructField("source", S),
        T.StructField("loaded_at", T.TimestampType()),
    ])


DROPS = T.StructType([
    T.StructField("drop_id", L),
    T.StructField("file_path", S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", S),
])

# A document loaded from a JSON drop.
LOADED_DROP = T.StructType([T.StructField("drop_id", L), T.StructField("sbom", SBOM_CORE)])

EDGES = T.StructType([
    T.StructField("project_id", S),
    T.StructField("dependency_name", S),
    T.StructField("dependency_version", S),
])

LONG = T.StructType([
    T.StructField("metric_level", S),
    T.StructField("dependency_id", S),
    T.StructField("project_count", L),
    T.StructField("total_project_count", L),
    T.StructField("relative_distribution", D),
    T.StructField("percentile_rank", D),
    T.StructField("run_date", T.DateType()),
])

WIDE = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("dependency_name", S),
    T.StructField("dependency_version", S),
    T.StructField("project_count_name", L),
    T.StructField("relative_distribution_name", D),
    T.StructField("percentile_rank_name", D),
    T.StructField("project_count_version", L),
    T.StructField("relative_distribution_version", D),
    T.StructField("percentile_rank_version", D),
])

# The newest wide row per package and version, split by a hash of both.
CURRENT = T.StructType([*WIDE.fields, T.StructField("part", T.IntegerType())])

REQUESTS = T.StructType([
    T.StructField("request_id", L),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("target", S),
    T.StructField("dependency_ids", T.ArrayType(S)),
    T.StructField("dependency_names", T.ArrayType(S)),
    T.StructField("dependency_versions", T.ArrayType(S)),
])

LONG_COLUMNS = [f.name for f in LONG.fields]
WIDE_COLUMNS = [f.name for f in WIDE.fields]
