"""The documents of each project in loading order, from which its current one and its changes follow.

A project may be scanned on every build, so one project can own a large part of
all documents. Nothing here sorts or collects a project in one task: reloads are
found per content, the current document with an aggregate that is combined
before the shuffle, and neighbours per project and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECT = "project_id"


def project_documents(docs: DataFrame) -> DataFrame:
    """(project_id, doc_id, loaded_at) of the documents of each project, reloads skipped.

    ``docs`` are whole SBOM documents. They belong to the project that they
    name, if they list a package with a name. A reload equals an earlier
    document, by ``loaded_at`` and then ``doc_id``, in every field.
    """
    named = F.exists("sbom.packages", lambda p: p["name"].isNotNull())
    content = F.sha2(F.to_json("sbom", {"ignoreNullFields": "false"}), 256)
    return (docs.where(F.col("sbom.documentNamespace").isNotNull() & named)
            .select(F.col("sbom.documentNamespace").alias(PROJECT), content.alias("content"), F.struct("loaded_at", "doc_id").alias("load"))
            .groupBy(PROJECT, "content").agg(F.min("load").alias("load"))
            .select(PROJECT, "load.doc_id", "load.loaded_at"))


def current_documents(documents: DataFrame) -> DataFrame:
    """The last of the ``project_documents`` of every project."""
    return (documents.groupBy(PROJECT).agg(F.max(F.struct("loaded_at", "doc_id")).alias("load"))
            .select(PROJECT, "load.doc_id", "load.loaded_at"))


def with_previous(documents: DataFrame) -> DataFrame:
    """``project_documents`` with ``previous_id``, the document before each; NULL for a project's first.

    Within a day the document before is the neighbour. The first of a day
    follows the last of the latest earlier day, and days are few.
    """
    day = F.to_date("loaded_at").alias("day")
    in_order = Window.partitionBy(PROJECT, "day").orderBy("loaded_at", "doc_id")
    rows = documents.select(PROJECT, "doc_id", "loaded_at", day)
    last = rows.groupBy(PROJECT, "day").agg(F.max(F.struct("loaded_at", "doc_id"))["doc_id"].alias("last"))
    before = last.select(PROJECT, "day", F.lag("last").over(Window.partitionBy(PROJECT).orderBy("day")).alias("before"))
    return (rows.withColumn("neighbour", F.lag("doc_id").over(in_order)).join(before, [PROJECT, "day"])
            .select(PROJECT, "doc_id", "loaded_at", F.coalesce("neighbour", "before").alias("previous_id")))
