"""Secret scans with an incremental ledger of scanned contents.

Every version of a document is addressed by the SHA-256 of its text. The
ledger records which texts were scanned under which version of which rule,
with the findings. A scan reads only the (text, rule version) pairs that the
ledger lacks, appends them, and joins all findings back to every document that
has or had the text. All steps are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depadopt.llm.tables import stored
from depadopt.storage import path_exists, table_path, work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern of two groups (what introduces the value, the value)
    and the least length of the value. Raise ``version`` when either changes."""

    kind: str
    version: int
    pattern: str
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 12),
    Rule("access", 1, r"()(AKIA[A-Z0-9]{14,})", 18),
    Rule("hex", 1, r"()([0-9a-f]{16,})", 16),
)

LEDGER = T.StructType([
    T.StructField("blob", T.BinaryType()), T.StructField("kind", T.StringType()),
    T.StructField("version", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()),
])
MATCH, VALUE, REST, OTHER = "\x01", "\x03", "\x02", "\x04"
PIECES = "array<struct<rule:int,size:int,matched:int,value:int>>"


def _pieces(text: Column, number: int, rule: Rule) -> Column:
    """The text cut before every match, as lengths: of the piece, its matched part and its value.

    Control characters mark the cuts. Those that the text has itself are first
    replaced by another one, which no rule matches, so positions hold.
    """
    for mark in (MATCH, VALUE, REST):
        text = F.replace(text, F.lit(mark), F.lit(OTHER))
    cut = F.split(F.regexp_replace(text, rule.pattern, f"{MATCH}$1{VALUE}$2{REST}"), MATCH)

    def lengths(piece: Column) -> Column:
        found = F.substring_index(piece, REST, 1)
        is_match = F.contains(piece, F.lit(REST))
        return F.struct(
            F.lit(number).alias("rule"), (F.length(piece) - F.when(is_match, 2).otherwise(0)).alias("size"),
            F.when(is_match, F.length(found) - 1).alias("matched"),
            F.when(is_match, F.length(F.substring_index(found, VALUE, -1))).alias("value"))

    return F.transform(cut, lengths).cast(PIECES)


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``texts`` (blob, text, seen): every finding, and one row without positions per rule run.

    Matches of a rule are the leftmost ones that do not overlap; those with too
    short a value are dropped afterwards. Positions count code points from 0
    and ``stop`` is exclusive. Rules whose kind is in ``seen`` are skipped.
    """
    pieces = F.concat(*[F.when(F.array_contains("seen", rule.kind), F.array().cast(PIECES))
                        .otherwise(_pieces(F.col("text"), i, rule)) for i, rule in enumerate(rules)])
    rows = (texts.select("blob", F.posexplode(pieces).alias("at", "p")).select("blob", "at", "p.*")
            .dropDuplicates(["blob", "at"]))
    start = F.sum("size").over(Window.partitionBy("blob", "rule").orderBy("at")) - F.col("size")
    of = lambda field: F.element_at(F.array(*[F.lit(getattr(r, field)) for r in rules]), F.col("rule") + 1)
    return (rows.withColumn("start", F.when(F.col("value").isNotNull(), start))
            .where(F.col("value").isNull() | (F.col("value") >= of("least")))
            .select("blob", of("kind").alias("kind"), of("version").alias("version"), "start",
                    (F.col("start") + F.col("matched")).alias("stop")))


def _current(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows made by the present version of a rule."""
    versions = F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, rule.version)])
    return ledger.where(versions[F.col("kind")] == F.col("version"))


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, findings) for every row of ``docs`` (doc_id, text), scanning only what ``ledger`` lacks.

    ``ledger`` is the path of a table that the scan creates or appends to; the
    append commits as a whole, so a scan that was stopped is simply repeated.
    Findings are (start, kind, stop), ordered by start, then by the order of
    the rules, and empty for texts without any. NULL counts as an empty text.
    Texts shared by many documents are scanned once.
    """
    spark = docs.sparkSession
    nothing = F.array().cast("array<string>")
    # A row is found again by its id and a quick hash, as ids may repeat; the digest is computed only once.
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("one", F.struct("doc_id", F.xxhash64("text").alias("quick"))))
    versions = stored(texts.select("doc_id", "one", F.unhex(F.sha2("text", 256)).alias("blob")), "versions")
    unseen = versions.groupBy("blob").agg(F.min("one").alias("one"))
    if path_exists(spark, ledger):
        seen = _current(spark.read.schema(LEDGER).parquet(ledger), rules).groupBy("blob").agg(F.collect_set("kind").alias("seen"))
        unseen = unseen.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", nothing)).where(F.size("seen") < len(rules))
    else:
        unseen = unseen.withColumn("seen", nothing)
    fresh = texts.join(unseen, "one")
    find_secrets(fresh, rules).write.mode("append").parquet(ledger)
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).alias("rule")
    found = (_current(spark.read.schema(LEDGER).parquet(ledger), rules).where("start is not null").groupBy("blob")
             .agg(F.array_sort(F.collect_list(F.struct("start", order, "kind", "stop"))).alias("findings")))
    return versions.join(found, "blob", "left").select(
        "doc_id", F.coalesce("findings", F.array().cast("array<struct<start:bigint,rule:bigint,kind:string,stop:bigint>>"))
        .alias("findings"))


def secret_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as text, and a checksum of the spans.

    The ledger is new for each run, so every distinct text is scanned once.
    """
    found = scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")), work_dir(spark, "ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.withColumn("spans", spans).select(
        "doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2("spans", 256).alias("base_sha256"), "spans")
