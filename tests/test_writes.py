"""Stored snapshots, backfills, compaction and merges are idempotent and restartable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depadopt.plans import backfill
from depadopt.plans.backfill import backfill_long, write_missing_months
from depadopt.plans.history_reports import compact_stored_history, current_wide_metrics, merge_history_into_current
from depadopt.plans.snapshots import adoption_long, adoption_wide, store_long_snapshot
from depadopt.schemas import WIDE
from depadopt.sources import history as history_source
from depadopt.sources.history import import_history, read_long_history, read_wide_history
from depadopt.storage import existing_partitions
from tests.helpers import docs_frame, edges_docs, rows
from tests.test_models import CORE


def test_snapshot_rerun_replaces_only_its_date(spark, tmp_path):
    target = str(tmp_path / "long")
    core = docs_frame(spark, CORE)
    store_long_snapshot(adoption_long(core, dt.date(2024, 1, 1)), target)
    store_long_snapshot(adoption_long(edges_docs(spark, [("p1", "a", "1")]), dt.date(2024, 1, 2)), target)
    store_long_snapshot(adoption_long(edges_docs(spark, [("p1", "a", "1")]), dt.date(2024, 1, 2)), target)
    h = read_long_history(spark, target)
    assert h.where(F.col("run_date") == "2024-01-02").count() == 2
    assert h.where(F.col("run_date") == "2024-01-01").count() == 12


def test_empty_snapshot_rejected(spark, tmp_path):
    target = str(tmp_path / "long")
    store_long_snapshot(adoption_long(edges_docs(spark, [("p1", "a", "1")]), dt.date(2024, 1, 2)), target)
    with pytest.raises(ValueError):
        store_long_snapshot(adoption_long(edges_docs(spark, []), dt.date(2024, 1, 2)), target)
    assert read_long_history(spark, target).count() == 2


def test_stored_order(spark, tmp_path):
    target = str(tmp_path / "long")
    store_long_snapshot(adoption_long(docs_frame(spark, CORE), dt.date(2024, 1, 1)), target)
    got = [(r.metric_level, r.relative_distribution) for r in spark.read.parquet(target).collect()]
    assert got == sorted(got, key=lambda t: (t[0], -t[1]))


def _dated_docs(spark):
    base = dt.datetime(2024, 1, 15)
    made_up = [("p1", "a", "1", 0), ("p2", "a", None, 40), ("p2", "b", "2", 40), ("p3", "a", "1", 100),
               (None, "c", "1", 100)]
    df = edges_docs(spark, [(p, n, v) for p, n, v, _ in made_up])
    when = {i: base + dt.timedelta(days=d) for i, (_, _, _, d) in enumerate(made_up)}
    stamps = spark.createDataFrame([(i, t) for i, t in when.items()], "doc_id long, ts timestamp")
    return df.drop("loaded_at").join(stamps.withColumnRenamed("ts", "loaded_at"), "doc_id")


def test_backfill_equals_monthly_recompute_and_restarts(spark, tmp_path):
    docs = _dated_docs(spark)
    filled = backfill_long(docs)
    for end in ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"]:
        cutoff = F.lit(end).cast("date") + F.expr("INTERVAL 1 DAY")
        want = adoption_long(docs.where(F.col("loaded_at") < cutoff), dt.date.fromisoformat(end))
        assert rows(filled.where(F.col("run_date") == end)) == rows(want.select(*filled.columns))
    target = str(tmp_path / "backfill")
    write_missing_months(spark, filled.where(F.col("run_date") <= "2024-02-29"), target)
    write_missing_months(spark, filled, target)
    write_missing_months(spark, filled, target)
    assert existing_partitions(spark, target) == ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"]
    assert read_long_history(spark, target).count() == filled.count()


def test_tasks_that_write_a_backfill_grow_with_its_rows_not_its_spans(spark, monkeypatch):
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", 10)
    spans = spark.sql("SELECT string(id) AS dependency_id, DATE'2000-01-31' AS _from, DATE'2024-12-31' AS _to FROM range(2)")
    dealt = backfill.deal_out(spans, "dependency_id")
    assert dealt.rdd.getNumPartitions() == 60 and rows(dealt) == rows(spans)
    assert rows(backfill.deal_out(spans.where("false"), "dependency_id")) == []


def _two_runs(spark):
    return (adoption_wide(docs_frame(spark, CORE), dt.date(2024, 1, 1)),
            adoption_wide(edges_docs(spark, [("p1", "a", "1")]), dt.date(2024, 1, 2)))


def _files(folder):
    return {str(f) for f in folder.rglob("*.parquet")}


def test_compaction_shrinks_the_stored_history_itself(spark, tmp_path):
    one, two = _two_runs(spark)
    target, copies = str(tmp_path / "history"), str(tmp_path / "copies")
    import_history(one.unionByName(one).unionByName(two), target)
    untouched = _files(tmp_path / "history" / "run_date=2024-01-02")
    compact_stored_history(spark, target, WIDE, copies)
    assert rows(read_wide_history(spark, target), WIDE.names) == rows(one.unionByName(two))
    assert _files(tmp_path / "history" / "run_date=2024-01-02") == untouched and not _files(tmp_path / "copies")
    # A row added to a date that was compacted before stays.
    two.withColumn("run_date", F.lit("2024-01-01").cast("date")).write.mode("append").partitionBy("run_date").parquet(target)
    compact_stored_history(spark, target, WIDE, copies)
    assert read_wide_history(spark, target).where("run_date = '2024-01-01'").count() == one.count() + 1


def _stop_before_replacing(monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(history_source, "write_partitions", stop)


def test_stopped_replacement_is_completed_from_its_copy(spark, tmp_path, monkeypatch):
    one, two = _two_runs(spark)
    target, copies = str(tmp_path / "history"), str(tmp_path / "copies")
    import_history(one.unionByName(one).unionByName(two), target)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        _stop_before_replacing(m)
        compact_stored_history(spark, target, WIDE, copies)
    # The worst moment: the old files are gone, the new ones not yet in place.
    (tmp_path / "history" / "run_date=2024-01-01").rename(tmp_path / "gone")
    compact_stored_history(spark, target, WIDE, copies)
    assert rows(read_wide_history(spark, target), WIDE.names) == rows(one.unionByName(two))


def test_merge_rewrites_only_the_parts_of_the_run(spark, tmp_path, monkeypatch):
    one, two = _two_runs(spark)
    target = str(tmp_path)
    merge_history_into_current(spark, one, target)
    before = _files(tmp_path / "current")
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        _stop_before_replacing(m)
        merge_history_into_current(spark, one.unionByName(two), target)
    merged = merge_history_into_current(spark, one.unionByName(two), target)
    assert rows(merged) == rows(current_wide_metrics(one.unionByName(two)))
    assert len(before - _files(tmp_path / "current")) == 1 and len(before) > 1
    after = _files(tmp_path)
    assert rows(merge_history_into_current(spark, one.unionByName(two), target)) == rows(merged) and _files(tmp_path) == after
