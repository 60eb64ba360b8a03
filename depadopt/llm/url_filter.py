"""URL filter: rules where they fit, elsewhere the ratio of two character language models.

One model is fitted to the URLs that rules allow and one to those they block.
Both are variable-order Markov models of the pieces between delimiters, of which
a corpus has far fewer than URLs: a character's chance given the longest known
context in its piece, smoothed by the chances given shorter ones. Every piece
adds to what the models know. A URL is blocked when its log-likelihood
under the blocked model exceeds that under the allowed one by more than a
calibrated amount per character.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.llm.tables import stored
from depadopt.storage import table_path


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of the rule-labelled URLs on the wrong side of the level, if the two kinds were evenly spread.
TAIL = 0.01
#: A run of delimiters with the text behind it.
PIECE = r"[/.?#&=:_+-]*[^/.?#&=:_+-]*"
KINDS = ("block", "allow")
#: The labelled URLs that a model counts: those of one fold, to score the other fold, or all, to score new URLs.
MODELS = ("even", "odd", "all")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def apply_rules(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct (rule, verdict), or NULL."""
    fits = [F.when(((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def places(pieces: DataFrame) -> DataFrame:
    """``pieces`` with (at, size, context, next) for every character of ``piece`` behind each of its contexts.

    Contexts have 0, 1, 3, 9, ... characters, as far back as the start of the
    piece, which counts as a character too. They are known by 64-bit codes, each
    made of those of its thirds, so long pieces cost little more a character.
    """
    piece = F.col("piece")
    single = F.transform(F.concat(F.array(F.lit("")), F.split(piece, "")), lambda c: F.xxhash64(c))
    sizes = F.expr("transform(sequence(0, int(log(3, length(piece)) + 1e-9)), k -> int(power(3, k)))")
    codes = F.aggregate(sizes, F.array(single), lambda found, size: F.concat(found, F.array(F.transform(
        F.element_at(found, -1), lambda code, i: F.xxhash64(
            code, F.get(F.element_at(found, -1), i - size), F.get(F.element_at(found, -1), i - 2 * size))))))

    def behind(codes: Column, sizes: Column) -> Column:
        context = lambda at, size, code, c: F.struct(
            at.alias("at"), size.alias("size"), code.alias("context"), c.alias("next"))
        return F.flatten(F.transform(F.split(piece, ""), lambda c, at: F.concat(
            F.array(context(at, F.lit(0), F.lit(0).cast("long"), c)),
            F.transform(F.filter(sizes, lambda size: size <= at + 1),
                        lambda size, k: context(at, size, F.get(F.get(codes, k), at), c)))))

    # Bound as an element of an array, the codes are computed once a piece.
    found = F.flatten(F.transform(F.array(F.struct(codes.alias("codes"), sizes.alias("sizes"))),
                                  lambda v: behind(v["codes"], v["sizes"])))
    return pieces.select("*", F.explode(found).alias("_place")).select(*pieces.columns, "_place.*")


def score_pieces(pieces: DataFrame) -> DataFrame:
    """(piece, even, odd, all): summed log ratio of a piece's chances, blocked to allowed, under each of ``MODELS``.

    ``pieces`` holds how often each piece occurs in the URLs that a model
    counts, as ``block_even`` and so on. Each context mixes the observed share
    of the character with its chance in the shorter context, which weighs as
    much as one observation per distinct character seen in the context.
    """
    counts = [f"{kind}_{model}" for kind in KINDS for model in MODELS]
    grams = stored(places(pieces).groupBy("context", "next").agg(*[F.sum(c).alias(c) for c in counts]), "url-grams")
    alphabet = max(1, grams.where("context = 0").count())
    totals = grams.groupBy("context").agg(*[F.struct(
        F.sum(c).alias("seen"), F.count_if(F.col(c) > 0).alias("distinct")).alias(f"of_{c}") for c in counts])

    def mixed(c: str) -> Column:
        """Share of the character, and weight of its chance in the shorter context."""
        seen, distinct = F.col(f"of_{c}.seen"), F.col(f"of_{c}.distinct")
        return F.struct(F.when(seen > 0, F.col(c) / (seen + distinct)).otherwise(0.0).cast("float").alias("share"),
                        F.when(seen > 0, distinct / (seen + distinct)).otherwise(1.0).cast("float").alias("rest")).alias(c)

    known = stored(grams.join(totals.where(" + ".join(f"of_{kind}_all.seen" for kind in KINDS) + " > 0"), "context")
                   .select("context", "next", *[mixed(c) for c in counts]), "url-chances")
    # Places are far larger than the stored pieces from which their size is estimated, so neither side is broadcast.
    steps = (places(pieces.select("piece")).hint("merge").join(known, ["context", "next"])
             .groupBy("piece", "at").agg(F.array_sort(F.collect_list(F.struct("size", *counts))).alias("steps")))
    chance = lambda c: F.aggregate("steps", F.lit(1 / alphabet), lambda p, s: s[c]["share"] + s[c]["rest"] * p)
    return (steps.select("piece", *[F.log(chance(f"block_{m}") / chance(f"allow_{m}")).alias(m) for m in MODELS])
            .groupBy("piece").agg(*[F.sum(m).alias(m) for m in MODELS]))


def score_urls(urls: DataFrame) -> DataFrame:
    """``urls`` (id, url, block, allow) with ``ratio``: mean log ratio of the two models' chances per character.

    Labelled URLs are dealt into two folds, and each is scored by what the
    other fold teaches, so they are scored like new ones.
    """
    parts = urls.select("id", "block", "allow", F.when(F.col("block") + F.col("allow") == 0, "all").when(
        F.xxhash64("url") % 2 == 0, "odd").otherwise("even").alias("model"),
        F.explode(F.regexp_extract_all("url", F.lit(PIECE), F.lit(0))).alias("piece")).where("piece <> ''")
    # A URL that the even fold scores belongs to the odd one.
    taught = {"even": F.col("model") == "odd", "odd": F.col("model") == "even", "all": F.lit(True)}
    pieces = stored(parts.groupBy("piece").agg(*[
        F.sum(F.when(taught[m], F.col(kind)).otherwise(0)).alias(f"{kind}_{m}") for kind in KINDS for m in MODELS]), "url-pieces")
    # A piece becomes dozens of rows, so the few bytes of all pieces are dealt over many tasks.
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores = stored(score_pieces(pieces.repartition(tasks)), "url-piece-scores")
    ratio = F.coalesce(*[F.when(F.col("model") == m, F.col(m)) for m in MODELS])
    sums = parts.join(scores, "piece").groupBy("id").agg(F.sum(ratio).alias("ratio"))
    return urls.join(sums, "id", "left").select(
        *urls.columns, (F.coalesce("ratio", F.lit(0.0)) / F.length("url")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, tail: float = TAIL) -> DataFrame:
    """``pages`` with host, path, rule, ratio and verdict for every ``url``.

    URLs that no rule fits are blocked when their mean log ratio per character
    exceeds a level halfway between the highest of the allowed URLs and the
    lowest of the blocked ones, ``tail`` of either left aside. Without both allowed and blocked
    examples, and for NULL or empty URLs, the verdict is ``allow``. ``ratio``
    is NULL where a rule decides. Columns of the same names are replaced.
    The models count repeated rows each time; the level counts each URL once.
    """
    new = ["host", "path", "rule", "ratio", "verdict"]
    host, path = url_parts(F.col("url"))
    base = pages.select(*[c for c in pages.columns if c not in new], host.alias("host"), path.alias("path"))
    ruling = apply_rules(rules)
    urls = stored(base.where("url <> ''").groupBy("url").agg(*[
        F.count_if(ruling["verdict"] == v).alias(v) for v in ("block", "allow")])
        .withColumn("id", F.monotonically_increasing_id()), "urls")
    scored = stored(score_urls(urls), "url-scores")
    high, low = scored.agg(F.percentile_approx(F.when(F.col("allow") > 0, F.col("ratio")), 1 - tail),
                           F.percentile_approx(F.when(F.col("block") > 0, F.col("ratio")), tail)).first()
    method = F.lit("allow") if high is None or low is None else (
        F.when(F.col("ratio") > (high + low) / 2, "block").otherwise("allow"))
    return (base.join(scored.where("block + allow = 0").select("url", "ratio"), "url", "left")
            .select(*[c for c in pages.columns if c not in new], "host", "path", ruling["rule"].alias("rule"), "ratio",
                    F.coalesce(ruling["verdict"], method).alias("verdict")))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so, if any."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "ratio")
