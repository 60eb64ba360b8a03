"""Line deduplication: delete later copies of runs of lines that repeat anywhere in the corpus.

Every line is the start of a suffix of its document's line sequence. Prefix
doubling groups the suffixes that begin with the same 1, 2, 4, ... lines and
names each group by its first member in corpus order (id, then line). A group
of two or more is an interval of suffixes with a common prefix of that many
lines. Two overlapping names identify a run of any length, so a run is a later
copy exactly when the first suffix that begins with it is another one. Only
lines that repeat by themselves take part, and no suffix is ever stored.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depadopt.llm.tables import stored
from depadopt.storage import table_path

MIN_WORDS = 50
DOC = ["_id", "_digest"]


def _same_doc(left: DataFrame, right: DataFrame) -> Column:
    return left["_id"].eqNullSafe(right["_id"]) & (left["_digest"] == right["_digest"])


def _place(line: str = "_line") -> Column:
    return F.struct(*DOC, F.col(line).alias("_line"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_id": F.col("doc_id"), "_digest": F.xxhash64("text")})


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines whose text occurs more than once: document, line number, words, and first place of that text."""
    lines = (_keyed(docs).select(*DOC, F.posexplode(F.split("text", "\n")).alias("_line", "content"))
             .select(*DOC, "_line", F.xxhash64("content").alias("_h1"), F.xxhash64(F.lit(1), "content").alias("_h2"),
                     F.greatest(F.lit(1), F.regexp_count("content", F.lit(r"\S+"))).alias("_words")))
    first = (lines.groupBy("_h1", "_h2").agg(F.min(_place()).alias("_name"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    return lines.join(first, ["_h1", "_h2"]).select(*DOC, "_line", "_words", "_name")


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(document, start, lines) of every shortest run of repeated lines with ``min_words`` words.

    There is one from each line onwards and one from each line backwards, as
    far as its stretch of repeated lines allows. Together they cover exactly
    the lines of all longer runs.
    """
    doc = Window.partitionBy(*DOC)
    marked = lines.select(*DOC, "_line", "_words", (
        F.col("_line") - F.dense_rank().over(doc.orderBy("_line"))).alias("_stretch")).distinct()
    stretch = Window.partitionBy(*DOC, "_stretch")
    marked = (marked.withColumn("_to", F.sum("_words").over(stretch.orderBy("_line")))
              .withColumn("_from", F.col("_to") - F.col("_words")))
    before = Window.unboundedPreceding
    ends = F.min("_line").over(stretch.orderBy(F.desc("_from")).rangeBetween(before, -min_words)) - 1
    starts = F.max("_line").over(stretch.orderBy("_to").rangeBetween(before, -min_words)) + 1
    edges = marked.select(
        *DOC, "_line", "_from", "_to", ends.alias("_end"), starts.alias("_start"),
        F.max("_line").over(stretch).alias("_last"), F.min("_line").over(stretch).alias("_first"),
        F.max("_to").over(stretch).alias("_all"))
    onwards = F.when(F.col("_all") - F.col("_from") >= min_words,
                     F.struct(F.col("_line").alias("a"), F.coalesce("_end", "_last").alias("b")))
    backwards = F.when(F.col("_to") >= min_words,
                       F.struct(F.coalesce("_start", "_first").alias("a"), F.col("_line").alias("b")))
    return (edges.select(*DOC, F.explode(F.array_distinct(F.array(onwards, backwards))).alias("_run"))
            .where("_run is not null")
            .select(*DOC, F.col("_run.a").alias("_line"), F.expr("_run.b - _run.a + 1").alias("_lines")).distinct())


def double_names(names: DataFrame, step: int) -> DataFrame:
    """From groups of suffixes with ``step`` common lines to groups with twice as many."""
    ahead = Window.partitionBy(*DOC).orderBy("_line").rangeBetween(step, step)
    pairs = names.withColumn("_next", F.min("_name").over(ahead)).where("_next is not null")
    first = (pairs.groupBy("_name", "_next").agg(F.min(_place()).alias("_both"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    return pairs.join(first, ["_name", "_next"]).select(*DOC, "_line", F.col("_both").alias("_name"))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(document, start, lines) of runs that occur earlier in the corpus and have at least ``min_words`` words."""
    lines = stored(repeated_lines(docs), "repeated-lines")
    runs = stored(shortest_runs(lines, min_words), "runs")
    longest = runs.agg(F.max("_lines")).first()[0] or 0
    names, step, found = lines.select(*DOC, "_line", "_name"), 1, None
    while step <= longest:
        here = runs.where((F.col("_lines") >= step) & (F.col("_lines") < 2 * step))
        tails = names.select(*DOC, F.col("_line").alias("_tail"), F.col("_name").alias("_tail_name"))
        named = here.join(names, _same_doc(here, names) & (here["_line"] == names["_line"])).select(
            here["_id"], here["_digest"], here["_line"], "_lines", "_name",
            (here["_line"] + F.col("_lines") - step).alias("_tail"))
        if step > 1:
            named = named.join(tails, _same_doc(named, tails) & (named["_tail"] == tails["_tail"])).select(
                named["_id"], named["_digest"], "_line", "_lines", "_name", "_tail_name")
            first = named.groupBy("_lines", "_name", "_tail_name").agg(F.min(_place()).alias("_earliest"))
            named = named.join(first, ["_lines", "_name", "_tail_name"])
        else:  # a single line's name is its first place
            named = named.withColumn("_earliest", F.col("_name"))
        copies = named.where(F.col("_earliest") < _place()).select(*DOC, "_line", "_lines")
        found = copies if found is None else found.unionByName(copies)
        step *= 2
        if step <= longest:
            names = stored(double_names(names, step // 2), "names")
    return runs.where(F.lit(False)) if found is None else found


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of repeated runs of lines, and the number of ``removed_lines``.

    A run counts from ``min_words`` words on, which white space of any kind parts (at least one a line), so common
    short lines stay. The first copy in the order of ``doc_id`` and line stays.
    NULL and empty texts are unchanged; rows that repeat both id and text are
    one document and all get its result; a NULL id sorts first. Other columns
    pass through, except that ``removed_lines`` is replaced.
    """
    copies = later_copies(docs, min_words)
    gone = copies.select(*DOC, F.explode(F.expr("sequence(_line, _line + _lines - 1)")).alias("_line")).distinct()
    spans = (gone.withColumn("_span", F.col("_line") - F.row_number().over(Window.partitionBy(*DOC).orderBy("_line")))
             .groupBy(*DOC, "_span").agg(F.min("_line").alias("a"), F.max("_line").alias("b"))
             .groupBy(*DOC).agg(F.collect_list(F.struct("a", "b")).alias("_spans"), F.sum(F.expr("b - a + 1")).alias("_gone")))
    same = docs["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_digest"])
    kept = F.array_join(F.filter(
        F.split(docs["text"], "\n"), lambda _, i: ~F.exists(spans["_spans"], lambda s: (i >= s["a"]) & (i <= s["b"]))), "\n")
    return (docs.join(spans, same, "left")
            .select(*[F.when(spans["_spans"].isNull(), docs["text"]).otherwise(kept).alias("text") if c == "text"
                      else docs[c] for c in docs.columns if c != "removed_lines"],
                    F.coalesce(spans["_gone"], F.lit(0)).alias("removed_lines")))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return delete_repeated_runs(docs.select("doc_id", "text"))
