"""Reports on what projects use now, what they changed, and who uses a given package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depadopt.functions import fill_unknown_version, safe_share
from depadopt.operators.counting import NAME, PROJECT, VERSION, attach_total
from depadopt.operators.edges import flatten_edges
from depadopt.operators.project_documents import current_documents, project_documents, with_previous
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.history import read_wide_history
from depadopt.sources.requests import read_requests, requested_names, requested_pairs
from depadopt.storage import stored, table_path


#: Tasks among which the packages of one requested name are spread, by project.
SPREAD = 32


def projects_using(docs: DataFrame, pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Which projects list a requested (name, version) of ``pairs`` or any version of a name in ``names``, and when last.

    Both kinds of requests are matched in one read: a package row takes the
    requests for its name, NULL standing for any version. A NULL version is
    ``(unknown)``. A name that most projects use would fill one task, so each
    name is matched in ``SPREAD`` parts, and all rows of a project are in one.
    The merge join deals rows by part, so that each task reduces its own parts
    only; where rows are read, a task would hold nearly every package that it reads.
    """
    wanted = (pairs.select(NAME, VERSION).unionByName(names.select(NAME, F.lit(None).cast("string").alias(VERSION)))
              .groupBy(NAME).agg(F.collect_set(VERSION).alias("versions"), F.bool_or(F.col(VERSION).isNull()).alias("any_version"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    usage = (flatten_edges(docs, "loaded_at").where(F.col(PROJECT).isNotNull())
             .select(NAME, fill_unknown_version(VERSION).alias(VERSION), PROJECT, "loaded_at", F.pmod(F.hash(PROJECT), F.lit(SPREAD)).alias("part")))
    asked = F.col("any_version") | F.array_contains("versions", F.col(VERSION))
    return (usage.join(wanted.hint("merge"), [NAME, "part"]).where(asked)
            .groupBy(NAME, "part", VERSION, PROJECT).agg(F.max("loaded_at").alias("last_loaded_at")).drop("part"))


def _package_key(package: Column) -> Column:
    """Name and version as one string, which sets of packages compare faster than structs: length of the name, name, version."""
    name, version = package["name"], package["versionInfo"]
    return F.concat(F.length(name).cast("string"), F.lit(":"), name, F.coalesce(F.concat(F.lit("@"), version), F.lit("")))


def _of_package_key(key: Column) -> tuple[Column, Column]:
    """Name and version of a ``_package_key``; the version is NULL if there was none."""
    length = F.substring_index(key, ":", 1)
    start, size = F.length(length) + 2, length.cast("int")
    rest = F.substr(key, start + size)
    return F.substr(key, start, size), F.when(rest != "", F.substr(rest, F.lit(2)))


def dependency_changes(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """Packages that each document of a project has ``added`` to or ``removed`` from the one before.

    ``documents`` are the ``project_documents`` of ``docs``. Every document
    meets the one before it, both with their whole list of distinct packages,
    so that only changes become rows.
    """
    steps = with_previous(documents).where("previous_id is not null").select(PROJECT, "doc_id", "loaded_at", "previous_id")
    listed = docs.select("doc_id", F.array_distinct(F.transform(
        F.filter("sbom.packages", lambda p: p["name"].isNotNull()), _package_key)).alias("packages"))
    both = (steps.join(listed, "doc_id").withColumnRenamed("packages", "now")
            .join(listed.select(F.col("doc_id").alias("previous_id"), F.col("packages").alias("before")), "previous_id"))
    changes = F.concat(
        F.transform(F.array_except("now", "before"), lambda p: F.struct(p.alias("key"), F.lit("added").alias("change"))),
        F.transform(F.array_except("before", "now"), lambda p: F.struct(p.alias("key"), F.lit("removed").alias("change"))))
    changed = both.select(PROJECT, "doc_id", "loaded_at", F.explode(changes).alias("p"))
    name, version = _of_package_key(F.col("p.key"))
    return changed.select(PROJECT, "doc_id", "loaded_at", name.alias(NAME), version.alias(VERSION), "p.change")


def current_usage(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """(project_id, dependency_name): the distinct names in every project's current document."""
    current = current_documents(documents).select("doc_id")
    return flatten_edges(docs.join(current, "doc_id", "left_semi")).select(PROJECT, NAME).distinct()


def dependency_retention(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """Per name, the projects that ever listed it and those whose current document still does."""
    ever = flatten_edges(docs).select(NAME, PROJECT).distinct()
    now = current_usage(docs, documents).select(NAME, PROJECT, F.lit(1).alias("current"))
    counts = (ever.withColumn("current", F.lit(None).cast("int")).unionByName(now)
              .groupBy(NAME, PROJECT).agg(F.max("current").alias("current"))
              .groupBy(NAME).agg(F.count(PROJECT).alias("project_count"), F.count("current").alias("current_project_count")))
    total = ever.agg(F.count_distinct(PROJECT).alias("total"))
    return attach_total(counts, total).select(
        NAME, "project_count", "current_project_count", safe_share("current_project_count", "total").alias("current_share"),
        safe_share("current_project_count", "project_count").alias("retained_share"))


def score_projects(docs: DataFrame, documents: DataFrame, wide_history: DataFrame) -> DataFrame:
    """Per project, how popular the packages in its current document are by the newest rank on record.

    Names that no stored run holds count as dependencies but have no score.
    """
    used = current_usage(docs, documents)
    newest = (wide_history.groupBy(NAME).agg(F.max(F.struct("run_date", "percentile_rank_name"))["percentile_rank_name"].alias("score")))
    return (used.join(newest, NAME, "left").groupBy(PROJECT).agg(
        F.count(NAME).alias("dependencies"), F.count("score").alias("scored_dependencies"),
        F.avg("score").alias("mean_percentile_rank"), F.min("score").alias("lowest_percentile_rank")))


# ---- jobs over a folder of tables -------------------------------------------------

def _docs(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    return read_sbom_documents(spark, table_path(tables_dir, "sbom_documents"), full)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(project_documents(_docs(spark, tables_dir, full=True)), "project_documents")


def projects_using_requested_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_requests(spark, table_path(tables_dir, "metric_requests"))
    return projects_using(_docs(spark, tables_dir), requested_pairs(requests), requested_names(requests))


def project_dependency_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dependency_changes(_docs(spark, tables_dir), _documents(spark, tables_dir))


def dependency_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dependency_retention(_docs(spark, tables_dir), _documents(spark, tables_dir))


def score_project_dependencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = read_wide_history(spark, table_path(tables_dir, "adoption_wide_history"))
    return score_projects(_docs(spark, tables_dir), _documents(spark, tables_dir), history)


# ---- reference SQL (DuckDB dialect) over the same tables ---------------------------

_PACKAGES = """
  SELECT d.doc_id, d.loaded_at, d.sbom.documentNamespace AS project_id,
         p.pkg.name AS dependency_name, p.pkg.versionInfo AS dependency_version
  FROM sbom_documents d, UNNEST(d.sbom.packages) AS p(pkg)
  WHERE p.pkg.name IS NOT NULL
"""

_PROJECT_DOCUMENTS = f"""
  SELECT project_id, doc_id, loaded_at,
         LAG(doc_id) OVER w AS previous_id, LEAD(doc_id) OVER w AS next_id
  FROM (
    SELECT sbom.documentNamespace AS project_id, doc_id, loaded_at,
           ROW_NUMBER() OVER (PARTITION BY sbom ORDER BY loaded_at, doc_id) AS copy
    FROM sbom_documents
    WHERE sbom.documentNamespace IS NOT NULL AND doc_id IN (SELECT doc_id FROM ({_PACKAGES})))
  WHERE copy = 1
  WINDOW w AS (PARTITION BY project_id ORDER BY loaded_at, doc_id)
"""

_CURRENT_USAGE = f"""
  SELECT DISTINCT e.project_id, e.dependency_name
  FROM ({_PACKAGES}) e JOIN ({_PROJECT_DOCUMENTS}) d USING (doc_id) WHERE d.next_id IS NULL
"""

PROJECTS_USING_REQUESTED_SQL = f"""
WITH wide AS (
  SELECT request_id, dependency_names AS n, dependency_versions AS v, COALESCE(len(dependency_versions), 0) AS k
  FROM metric_requests WHERE target = 'wide'
),
names AS (SELECT DISTINCT UNNEST(n) AS dependency_name FROM wide WHERE k = 0),
pairs AS (
  SELECT DISTINCT n[i] AS dependency_name, v[i] AS dependency_version
  FROM (SELECT n, v, UNNEST(range(1, k + 1)) AS i FROM wide WHERE k > 0 AND k = len(n))
),
e AS (
  SELECT dependency_name, COALESCE(dependency_version, '(unknown)') AS dependency_version, project_id, loaded_at
  FROM ({_PACKAGES}) WHERE project_id IS NOT NULL
)
SELECT dependency_name, dependency_version, project_id, MAX(loaded_at) AS last_loaded_at
FROM e
WHERE dependency_name IN (SELECT dependency_name FROM names WHERE dependency_name IS NOT NULL)
   OR EXISTS (SELECT 1 FROM pairs p WHERE p.dependency_name = e.dependency_name AND p.dependency_version = e.dependency_version)
GROUP BY ALL
"""

PROJECT_DEPENDENCY_CHANGES_SQL = f"""
WITH d AS ({_PROJECT_DOCUMENTS}),
e AS (SELECT DISTINCT doc_id, dependency_name, dependency_version FROM ({_PACKAGES})),
later AS (SELECT d.doc_id, dependency_name, dependency_version FROM d JOIN e USING (doc_id) WHERE previous_id IS NOT NULL),
earlier AS (SELECT d.doc_id, dependency_name, dependency_version FROM d JOIN e ON e.doc_id = d.previous_id),
changes AS (
  SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
  UNION ALL
  SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
)
SELECT project_id, doc_id, loaded_at, dependency_name, dependency_version, change FROM changes JOIN d USING (doc_id)
"""

DEPENDENCY_RETENTION_SQL = f"""
WITH e AS ({_PACKAGES}),
n AS (SELECT dependency_name, COUNT(DISTINCT project_id) AS ever FROM e GROUP BY 1),
c AS (SELECT dependency_name, COUNT(*) AS now FROM ({_CURRENT_USAGE}) GROUP BY 1),
t AS (SELECT COUNT(DISTINCT project_id) AS total FROM e)
SELECT dependency_name, CAST(ever AS BIGINT) AS project_count, CAST(COALESCE(now, 0) AS BIGINT) AS current_project_count,
       COALESCE(now, 0) / NULLIF(total, 0)::DOUBLE AS current_share,
       COALESCE(now, 0) / NULLIF(ever, 0)::DOUBLE AS retained_share
FROM n LEFT JOIN c USING (dependency_name), t
"""

SCORE_PROJECT_DEPENDENCIES_SQL = f"""
WITH newest AS (SELECT dependency_name, MAX(run_date) AS run_date FROM adoption_wide_history GROUP BY 1),
scores AS (
  SELECT dependency_name, MAX(percentile_rank_name) AS score
  FROM adoption_wide_history JOIN newest USING (dependency_name, run_date) GROUP BY 1
)
SELECT project_id, COUNT(*) AS dependencies, COUNT(score) AS scored_dependencies,
       AVG(score) AS mean_percentile_rank, MIN(score) AS lowest_percentile_rank
FROM ({_CURRENT_USAGE}) LEFT JOIN scores USING (dependency_name) GROUP BY 1
"""
