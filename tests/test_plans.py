"""Physical plans: pruned reads, pushed filters, no Python in the models, no single-task window over rows."""

import os

from depadopt.operators import lookups as lk
from depadopt.plans.snapshots import adoption_long, adoption_wide
from depadopt.sources.documents import read_sbom_documents
from depadopt.sources.history import read_long_history


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_reads_only_needed_leaves(spark, data_dir):
    docs = read_sbom_documents(spark, os.path.join(data_dir, "sf0.001", "sbom_documents.parquet"))
    plan = _plan(adoption_long(docs, "2025-01-01"))
    assert "ReadSchema: struct<sbom:struct<documentNamespace:string,packages:array<struct<name:string," \
           "versionInfo:string>>>>" in plan
    assert "supplier" not in plan and "creationInfo" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_rank_broadcasts_histogram(spark, data_dir):
    docs = read_sbom_documents(spark, os.path.join(data_dir, "sf0.001", "sbom_documents.parquet"))
    plan = _plan(adoption_wide(docs, "2025-01-01"))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def test_key_list_reaches_scan(spark, data_dir):
    h = read_long_history(spark, os.path.join(data_dir, "sf0.001", "adoption_long_history.parquet"))
    plan = _plan(lk.latest_by_ids(h, ["a", "b"]))
    assert "PushedFilters: [In(dependency_id" in plan or "PushedFilters: [IsNotNull(dependency_id), In(" in plan
    assert "WindowGroupLimit" in plan
