"""Golden tests of the two adoption models on small hand-made corpora."""

import datetime as dt
import re

import pytest

from depadopt.operators.counting import count_by_filled_version
from depadopt.plans.snapshots import adoption_long, adoption_wide, name_adoption_ranking, total_projects
from tests.helpers import docs_frame, edges_docs, rows

D = dt.date(2024, 1, 1)

# Made-up documents covering repeats, NULL and empty versions, case-only name
# differences, projects with no named package and a NULL namespace.
CORE = [
    ("p1", [("a", "1"), ("a", "1"), ("a", "2"), ("b", None)]),
    ("p2", [("a", "1"), ("c", "")]),
    ("p2", [("a", "1"), ("b", "1")]),
    ("p3", [("a", None), ("b", "(unknown)"), (None, "9")]),
    ("p4", [("a", "1"), ("A", "1"), None]),
    ("p5", []),
    ("p6", None),
    ("p7", [(None, "1")]),
    (None, [("d", "1")]),
    None,
]

COLS = ["metric_level", "dependency_id", "project_count", "total_project_count",
        "relative_distribution", "percentile_rank"]


def test_long_core(spark):
    got = rows(adoption_long(docs_frame(spark, CORE), D), COLS)
    want = [
        ("name", "a", 4, 4, 1.0, 1.0), ("name", "b", 3, 4, 0.75, 0.75), ("name", "A", 1, 4, 0.25, 0.25),
        ("name", "c", 1, 4, 0.25, 0.25), ("name", "d", 0, 4, 0.0, 0.0),
        ("version", "a@1", 3, 4, 0.75, 1.0), ("version", "A@1", 1, 4, 0.25, 1 / 6),
        ("version", "a@2", 1, 4, 0.25, 1 / 6), ("version", "b@(unknown)", 1, 4, 0.25, 1 / 6),
        ("version", "b@1", 1, 4, 0.25, 1 / 6), ("version", "c@", 1, 4, 0.25, 1 / 6),
        ("version", "d@1", 0, 4, 0.0, 0.0),
    ]
    assert got == rows_of(want)


def test_wide_core(spark):
    cols = ["dependency_name", "dependency_version", "project_count_name", "relative_distribution_name",
            "percentile_rank_name", "project_count_version", "relative_distribution_version",
            "percentile_rank_version"]
    got = rows(adoption_wide(docs_frame(spark, CORE), D), cols)
    want = [
        ("a", "(unknown)", 4, 1.0, 1.0, 1, 0.25, 1 / 7), ("a", "1", 4, 1.0, 1.0, 3, 0.75, 1.0),
        ("a", "2", 4, 1.0, 1.0, 1, 0.25, 1 / 7), ("b", "(unknown)", 3, 0.75, 0.75, 2, 0.5, 6 / 7),
        ("b", "1", 3, 0.75, 0.75, 1, 0.25, 1 / 7), ("A", "1", 1, 0.25, 0.25, 1, 0.25, 1 / 7),
        ("c", "", 1, 0.25, 0.25, 1, 0.25, 1 / 7), ("d", "1", 0, 0.0, 0.0, 0, 0.0, 0.0),
    ]
    assert got == rows_of(want)


def test_colliding_ids(spark):
    docs = edges_docs(spark, [("p1", "x@y", "1"), ("p2", "x@y", "1"), ("p1", "x", "y@1"), ("p3", "x@y@1", None)])
    got = rows(adoption_long(docs, D), COLS)
    want = [("name", "x@y", 2, 3, 2 / 3, 1.0), ("name", "x", 1, 3, 1 / 3, 0.0), ("name", "x@y@1", 1, 3, 1 / 3, 0.0),
            ("version", "x@y@1", 2, 3, 2 / 3, 1.0), ("version", "x@y@1", 1, 3, 1 / 3, 0.0)]
    assert got == rows_of(want)


@pytest.mark.parametrize("edges,long_rows,wide_rows,share", [
    ([], 0, 0, None),
    ([("p1", "a", "1")], 2, 1, 1.0),
    ([(None, "a", "1"), (None, "b", None)], 3, 2, None),
])
def test_degenerate(spark, edges, long_rows, wide_rows, share):
    docs = edges_docs(spark, edges)
    long = adoption_long(docs, D).collect()
    wide = adoption_wide(docs, D).collect()
    assert len(long) == long_rows and len(wide) == wide_rows
    assert all(r.percentile_rank == 0.0 and r.relative_distribution == share for r in long)
    assert all(r.percentile_rank_version == 0.0 for r in wide)


def test_run_date_default_is_today(spark):
    r = adoption_long(edges_docs(spark, [("p1", "a", "1")])).first()
    assert r.run_date == spark.sql("SELECT current_date() AS d").first().d


def test_name_ranking_matches_long_names(spark):
    docs = docs_frame(spark, CORE)
    names = rows(name_adoption_ranking(docs), ["dependency_name", "project_count", "relative_distribution",
                                                "percentile_rank"])
    long = [r[1:3] + r[4:] for r in rows(adoption_long(docs, D), COLS) if r[0] == "name"]
    assert names == sorted(long, key=repr)
    assert total_projects(docs).first()[0] == 4


def rows_of(want):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in w) for w in want), key=repr)


def test_versions_are_counted_before_the_shuffle_and_the_unknown_bucket_holds_a_project_once(spark):
    usage = spark.createDataFrame([
        ("a", None, "p1"), ("a", "(unknown)", "p1"), ("a", "(unknown)", "p2"), ("a", None, None), ("a", "1", "p1"), ("a", "1", None),
        ("a", "1", "p2"), ("b", "2", None), ("b", None, None), ("c", "", "")], "dependency_name string, dependency_version string, project_id string")
    counts = count_by_filled_version(usage)
    assert rows(counts) == [("a", "(unknown)", 2), ("a", "1", 2), ("b", "(unknown)", 0), ("b", "2", 0), ("c", "", 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^\n]*, project_id#\d+, ", plan), "every triple is shuffled"
