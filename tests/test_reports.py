"""Reports and exports on small tables made up for the tests, and what their plans shuffle and read."""

import re

from pyspark.sql import functions as F

from depadopt.operators.project_documents import project_documents
from depadopt.plans.backfill import backfill_long, backfill_wide
from depadopt.plans.lookups import export_json, read_json_lines
from depadopt.plans.project_reports import dependency_changes, projects_using
from depadopt.sources.documents import read_sbom_documents
from tests.helpers import docs_frame, edges_docs, rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffle_keys(df):
    """Column names that each shuffle of the plan deals rows by."""
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(df))]


def test_export_keeps_null_fields(spark, tmp_path):
    export_json(spark.createDataFrame([("a", None)], "name string, version string"), str(tmp_path / "out"))
    assert rows(read_json_lines(spark, str(tmp_path / "out"))) == [('{"name":"a","version":null}',)]


def test_backfills_do_not_read_documents_again(spark, data_dir):
    docs = read_sbom_documents(spark, f"{data_dir}/sf0.001/sbom_documents.parquet")
    for backfill in (backfill_long, backfill_wide):
        assert "FileScan" not in _plan(backfill(docs))


def test_wide_backfill_shuffles_no_row_per_month(spark, data_dir):
    docs = read_sbom_documents(spark, f"{data_dir}/sf0.001/sbom_documents.parquet")
    assert not any("run_date" in keys for keys in _shuffle_keys(backfill_wide(docs)))


def test_long_backfill_shuffles_no_row_per_month(spark, data_dir):
    docs = read_sbom_documents(spark, f"{data_dir}/sf0.001/sbom_documents.parquet")
    assert not any("run_date" in keys for keys in _shuffle_keys(backfill_long(docs)))


def test_requested_names_are_matched_in_parts(spark):
    docs = edges_docs(spark, [(f"p{i}", "lib", str(i % 2)) for i in range(50)] + [(None, "lib", "1"), ("p1", "other", None)])
    pairs = spark.createDataFrame([("lib", "1"), ("other", "(unknown)")], "dependency_name string, dependency_version string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        used = projects_using(docs, pairs, pairs.select("dependency_name").limit(0))
        assert used.count() == 26 and ["dependency_name", "part"] in _shuffle_keys(used)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_changes_shuffle_documents_not_packages(spark, data_dir):
    docs = read_sbom_documents(spark, f"{data_dir}/sf0.001/sbom_documents.parquet", True)
    keys = _shuffle_keys(dependency_changes(docs, project_documents(docs)))
    assert keys and not any("dependency_name" in k or "_groupingexpression" in k for k in keys)


def test_changes_keep_odd_names_and_versions(spark):
    listed = [("3:é@1", "2"), ("a", None), ("b", ""), ("c@1", None), ("", "1")], [("3:é@1", "2"), ("a", ""), ("b", None), ("c", "1"), ("", None)]
    docs = docs_frame(spark, [("p", packages) for packages in listed]).withColumn("loaded_at", F.timestamp_seconds("doc_id"))
    found = dependency_changes(docs, project_documents(docs)).select("dependency_name", "dependency_version", "change")
    assert {tuple(r) for r in found.collect()} == {(*p, "added") for p in listed[1][1:]} | {(*p, "removed") for p in listed[0][1:]}
