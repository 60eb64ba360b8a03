"""Lookups against a two-run history built from hand-made corpora."""

import datetime as dt

import pytest

from depadopt.operators import lookups as lk
from depadopt.plans.snapshots import adoption_long, adoption_wide
from tests.helpers import docs_frame, edges_docs, rows
from tests.test_models import CORE


@pytest.fixture(scope="module")
def histories(spark):
    core = docs_frame(spark, CORE)
    single = edges_docs(spark, [("p1", "a", "1")])
    long = adoption_long(core, dt.date(2024, 1, 1)).unionByName(adoption_long(single, dt.date(2024, 1, 2)))
    wide = adoption_wide(core, dt.date(2024, 1, 1)).unionByName(adoption_wide(single, dt.date(2024, 1, 2)))
    return long.cache(), wide.cache()


def test_latest_by_ids(histories):
    long, _ = histories
    got = rows(lk.latest_by_ids(long, ["a", "a", "b", "a@2", "zzz"]))
    assert got == sorted([("a", 1.0, 0.0, "2024-01-02"), ("b", 0.75, 0.75, "2024-01-01"),
                          ("a@2", 0.25, round(1 / 6, 9), "2024-01-01")], key=repr)


def test_latest_by_id_bare_string(histories):
    long, _ = histories
    assert rows(lk.latest_by_id(long, "a@1")) == [("a@1", 1.0, 0.0, "2024-01-02")]
    assert rows(lk.latest_by_ids(long, "a@1")) == [("a@1", 1.0, 0.0, "2024-01-02")]


def test_latest_by_pairs_and_names(histories):
    _, wide = histories
    assert rows(lk.latest_by_pairs(wide, [("a", "1"), ("a", "2"), ("a", "2")])) == sorted([
        ("a", "1", 1.0, 0.0, 1.0, 0.0, "2024-01-02", 1),
        ("a", "2", 1.0, 1.0, 0.25, round(1 / 7, 9), "2024-01-01", 1)], key=repr)
    assert rows(lk.latest_by_names(wide, ["a", "b"])) == sorted([
        ("a", None, 1.0, 0.0, None, None, "2024-01-02", 1),
        ("b", None, 0.75, 0.75, None, None, "2024-01-01", 1)], key=repr)


def test_version_and_name_metrics(histories):
    _, wide = histories
    assert rows(lk.latest_version_metrics(wide, [("a", "2"), ("b", "1")])) == sorted([
        ("a", "2", 0.25, round(1 / 7, 9), "2024-01-01"), ("b", "1", 0.25, round(1 / 7, 9), "2024-01-01")], key=repr)
    assert rows(lk.latest_name_metrics(wide, ["a", "b"])) == sorted([
        ("a", 1.0, 0.0, "2024-01-02"), ("b", 0.75, 0.75, "2024-01-01")], key=repr)


def test_lookup_dispatch_and_validation(histories):
    _, wide = histories
    assert rows(lk.lookup(wide, ["a"], None)) == rows(lk.lookup(wide, ["a"], []))
    assert len(lk.lookup(wide, ["c"], [""]).collect()) == 1
    with pytest.raises(ValueError):
        lk.lookup(wide, ["a", "b"], ["1"])


def test_unknown_keys(spark, histories):
    long, _ = histories
    assert lk.latest_by_ids(long, ["zzz", "a'; --"]).count() == 0
    with pytest.raises(LookupError):
        lk.latest_by_ids(long, ["zzz"], require_match=True)
    keys = spark.createDataFrame([("a",), ("a",), ("b",), ("a@2",), ("zzz",)], "dependency_id string")
    assert rows(lk.unmatched_keys(keys, long, ["dependency_id"])) == [("zzz",)]
