"""The nightly run gives the same tables whether or not it is stopped on the way."""

import datetime as dt
import json

import pytest

from depadopt.plans import nightly, snapshots
from depadopt.plans.history_reports import current_wide_metrics
from depadopt.plans.snapshots import adoption_long, adoption_wide
from depadopt.schemas import DROPS, LONG, WIDE
from depadopt.sources.history import import_history, read_long_history, read_wide_history
from tests.helpers import docs_frame, edges_docs, rows
from tests.test_models import CORE

DATE = dt.date(2024, 3, 1)


def _drops(spark):
    # Made-up uploads: one valid, one broken.
    payload = json.dumps({"documentNamespace": "p9", "packages": [{"name": "a", "versionInfo": "9"}]})
    return spark.createDataFrame([(1, "f", 1, dt.datetime(2024, 2, 1), payload), (2, "f", 2, dt.datetime(2024, 2, 1), "{")], DROPS)


def _old_runs(spark, target):
    old = edges_docs(spark, [("p1", "gone", "1"), ("p1", "a", "1")])
    long, wide = adoption_long(old, "2024-01-01"), adoption_wide(old, "2024-01-01")
    import_history(long.unionByName(long), f"{target}/adoption_long_history")
    import_history(wide.unionByName(wide), f"{target}/adoption_wide_history")
    return long, wide


def _tables(spark, target):
    return [rows(read_long_history(spark, f"{target}/adoption_long_history"), LONG.names), rows(read_wide_history(spark, f"{target}/adoption_wide_history"), WIDE.names),
            rows(read_wide_history(spark, f"{target}/current_wide_metrics")),
            *[sorted(r.drop_id for r in spark.read.parquet(f"{target}/{t}").collect()) for t in ("drop_documents", "drop_quarantine")]]


def test_a_run_stopped_after_any_step_gives_the_tables_of_a_clean_one(spark, tmp_path, monkeypatch):
    docs, drops = docs_frame(spark, CORE), _drops(spark)
    clean = str(tmp_path / "clean")
    long, wide = _old_runs(spark, clean)
    current = nightly.refresh_metrics(docs, drops, clean, DATE)
    want = _tables(spark, clean)
    corpus = docs.select("sbom").unionByName(docs_frame(spark, [("p9", [("a", "9")])]).select("sbom"))
    new = adoption_wide(corpus, DATE)
    assert want[0] == rows(long.unionByName(long).unionByName(adoption_long(corpus, DATE)))
    assert want[1] == rows(wide.unionByName(wide).unionByName(new)) and want[3:] == [[1], [2]]
    assert rows(current) == rows(current_wide_metrics(wide.unionByName(new)))

    stopped = str(tmp_path / "stopped")
    _old_runs(spark, stopped)
    mark, marked = nightly.mark_finished, []

    def stop_once_per_step(spark, target):
        step = target.rsplit("/", 1)[1]
        if step not in marked:  # the step is done, but not on record
            marked.append(step)
            raise KeyboardInterrupt
        mark(spark, target)

    monkeypatch.setattr(nightly, "mark_finished", stop_once_per_step)
    for _ in range(6):
        with pytest.raises(KeyboardInterrupt):
            nightly.refresh_metrics(docs, drops, stopped, DATE)
    nightly.refresh_metrics(docs, drops, stopped, DATE)
    assert marked == ["load_drops", "collect_usage", "store_long", "store_wide", "publish_current", "finished"]
    assert _tables(spark, stopped) == want
    nightly.refresh_metrics(docs, drops, stopped, DATE)
    assert _tables(spark, stopped) == want


def test_both_models_read_one_count_of_names_and_projects(spark, tmp_path, monkeypatch):
    docs, drops = docs_frame(spark, CORE), _drops(spark).where("drop_id = 2")
    want = rows(adoption_long(docs, DATE)), rows(adoption_wide(docs, DATE))
    for count in ("count_by_name", "count_projects"):
        monkeypatch.delattr(snapshots, count)  # a model that counted the usage again would fail
    nightly.refresh_metrics(docs, drops, str(tmp_path), DATE)
    assert (rows(read_long_history(spark, f"{tmp_path}/adoption_long_history"), LONG.names),
            rows(read_wide_history(spark, f"{tmp_path}/adoption_wide_history"), WIDE.names)) == want


def test_a_corpus_without_packages_leaves_the_histories_alone(spark, tmp_path):
    long, _ = _old_runs(spark, str(tmp_path))
    with pytest.raises(ValueError):
        nightly.refresh_metrics(docs_frame(spark, []), _drops(spark).where("drop_id = 2"), str(tmp_path), DATE)
    assert read_long_history(spark, f"{tmp_path}/adoption_long_history").count() == 2 * long.count()
