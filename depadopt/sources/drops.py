"""Raw JSON SBOM drops: validation, quarantine and once-only loading.

Payloads are parsed once, JVM-side, with an explicit schema whose leaves keep
their JSON type: no schema is ever inferred, no payload is too long, and a
wrongly typed field is caught instead of being coerced to text. A drop is valid when its payload, ignoring one leading byte-order
mark, is a JSON object whose ``documentNamespace`` (if present and not
null) is a string, whose ``packages`` (if present and not null) is an array
of objects or nulls, and whose elements' ``name`` and ``versionInfo`` (if
present and not null) are strings. Field names match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.schemas import DROPS
from depadopt.storage import path_exists

BOM = "﻿"
#: Leaves are VARIANT, so that a wrongly typed one is seen instead of turned into text.
PARSED = ("documentNamespace variant, packages array<struct<name:variant,versionInfo:variant>>, _malformed string")
LIMITLESS = str(2**31 - 1)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "maxStringLen": LIMITLESS, "maxNumLen": LIMITLESS, "maxNestingDepth": LIMITLESS}
PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_malformed"} | STRICT
#: What identifies a delivery: the same line of the same file with the same payload.
DELIVERY = ["file_path", "line_no", "payload_sha256"]


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DROPS).parquet(path)


def _leaf_ok(leaf: Column) -> Column:
    return F.coalesce(F.schema_of_variant(leaf).isin("VOID", "STRING"), F.lit(True))


def _text(leaf: Column) -> Column:
    return F.try_variant_get(leaf, "$", "string")


def _is_one_value(body: Column) -> Column:
    """Whether ``body`` is exactly one well-formed JSON value.

    The value is followed by its own checksum in an array. Only if both are
    read back as two elements did the value end where the text does. Elements
    read as text may be nested 1,000 deep; deeper objects are recognised by
    reading elements as objects, whose unknown fields are skipped.
    """
    digest = F.sha2(body, 256)
    texts = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT)
    objects = F.from_json(F.concat(F.lit("["), body, F.lit(',{"checksum of the value":"'), digest, F.lit('"}]')),
                          "array<struct<`checksum of the value`:string>>", STRICT)
    return F.when(F.coalesce((F.size(texts) == 2) & (texts[1] == digest), F.lit(False)), True).otherwise(
        F.coalesce((F.size(objects) == 2) & (objects[1]["checksum of the value"] == digest), F.lit(False)))


def _examine(payload: Column, parsed: Column, body: Column) -> Column:
    """Reason and document of a parsed payload, as one struct."""
    one_value = _is_one_value(body)
    packages_ok = F.coalesce(F.forall(parsed["packages"], lambda e: e.isNull() | (
        _leaf_ok(e["name"]) & _leaf_ok(e["versionInfo"]))), F.lit(True))
    reason = (F.when(payload.isNull() | (payload == ""), F.lit("empty"))
              .when(~one_value, F.lit("not_json"))
              .when(~body.rlike(r"^[ \t\r\n]*+\{"), F.lit("not_object"))
              .when(parsed["_malformed"].isNotNull() | ~_leaf_ok(parsed["documentNamespace"]) | ~packages_ok, F.lit("bad_type")))
    document = F.struct(
        _text(parsed["documentNamespace"]).alias("documentNamespace"),
        F.transform(parsed["packages"], lambda e: F.when(e.isNotNull(), F.struct(
            _text(e["name"]).alias("name"), _text(e["versionInfo"]).alias("versionInfo")))).alias("packages"))
    return F.struct(reason.alias("reason"), document.alias("sbom"))


def classify_drops(drops: DataFrame) -> DataFrame:
    """Every drop with its ``reason`` (``empty``, ``not_json``, ``not_object``, ``bad_type``; NULL when
    valid) and its document ``sbom``: the namespace and the packages' name and version, in order.

    The payload is parsed once: the parsed value is bound as the element of a
    one-element array, so no step that uses the result repeats the parse.
    """
    body = F.regexp_replace("payload", "^" + BOM, "")
    examined = F.transform(F.array(F.from_json(body, PARSED, PARSE_OPTIONS)), lambda v: _examine(F.col("payload"), v, body))
    return drops.withColumn("_examined", F.explode(examined)).select("*", "_examined.*").drop("_examined")


def quarantined_drops(drops: DataFrame) -> DataFrame:
    """Every invalid drop, redeliveries included, with the reason it was kept aside."""
    return (classify_drops(drops).where(F.col("reason").isNotNull())
            .select("drop_id", "file_path", "line_no", "reason"))


def delivered_documents(drops: DataFrame) -> DataFrame:
    """One document per delivered valid drop, with the ``DELIVERY`` key.

    Drops equal in file, line and payload are one delivery, loaded under the
    drop received first (ties: the smaller drop_id). The winner per delivery
    is found with an aggregate, which is combined map-side, so a line
    redelivered very often never lands in one task as a whole.
    """
    valid = (classify_drops(drops).where(F.col("reason").isNull())
             .select("file_path", "line_no", F.sha2("payload", 256).alias("payload_sha256"),
                     F.struct("received_at", "drop_id").alias("arrival"), "sbom"))
    return (valid.groupBy(*DELIVERY).agg(F.min("arrival").alias("first"), F.min_by("sbom", "arrival").alias("sbom"))
            .select(*DELIVERY, F.col("first.drop_id").alias("drop_id"), "sbom"))


def loaded_drops(drops: DataFrame) -> DataFrame:
    """(drop_id, sbom) of every delivered valid drop."""
    return delivered_documents(drops).select("drop_id", "sbom")


def append_new(df: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``target``.

    The anti join against what is already stored makes a rerun after a stop
    load every row exactly once; each append commits as a whole.
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, target):
        fresh = df.join(spark.read.schema(df.schema).parquet(target).select(*keys), keys, "left_anti")
    fresh.write.mode("append").parquet(target)
    return spark.read.schema(df.schema).parquet(target)
