"""Properties of the models on generated corpora."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from depadopt.plans.snapshots import adoption_long, adoption_wide
from tests.helpers import docs_frame, rows

names = st.sampled_from(["a", "b", "A", "a ", "x@1", "x", ""])
versions = st.one_of(st.none(), st.sampled_from(["1", "2", "(unknown)", "", "1@x"]))
packages = st.lists(st.one_of(st.none(), st.tuples(st.one_of(st.none(), names), versions)), max_size=4)
documents = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["p1", "p2", "p3", "P1"])),
                               st.one_of(st.none(), packages)), max_size=6)
D = dt.date(2024, 1, 1)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(documents)
def test_duplicates_change_nothing_and_levels_agree(spark, docs):
    once = docs_frame(spark, docs)
    twice = docs_frame(spark, docs + docs[::-1])
    assert rows(adoption_long(once, D)) == rows(adoption_long(twice, D))
    long_names = [r for r in rows(adoption_long(once, D)) if r[0] == "name"]
    wide = adoption_wide(once, D)
    wide_names = rows(wide.select("dependency_name", "project_count_name", "relative_distribution_name",
                                  "percentile_rank_name").distinct())
    assert wide_names == sorted([(r[1], r[2], r[4], r[5]) for r in long_names], key=repr)
    assert wide.where("project_count_version > project_count_name").count() == 0
