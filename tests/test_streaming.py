"""Streams fed in several batches, stopped and restarted, end equal to the batch jobs."""

import datetime as dt


from depadopt.plans.snapshots import adoption_wide, name_ranking_from_usage, usage_of
from depadopt.schemas import DROPS
from depadopt.sources.drops import loaded_drops
from depadopt.streaming import jobs as S
from tests.helpers import rows


def _made_up_drops():
    t0 = dt.datetime(2025, 8, 1)
    bodies = [
        '{"documentNamespace":"ns1","packages":[{"name":"a","versionInfo":"1"},{"name":"b"}]}',
        '{"documentNamespace":"ns2","packages":[{"name":"a","versionInfo":"2"}]}',
        "not json at all",
        '{"documentNamespace":"ns3","packages":[{"name":"a","versionInfo":"1"},{"name":"c","versionInfo":"1"}]}',
        '{"packages":[{"name":"d","versionInfo":"1"}]}',
        '{"documentNamespace":"ns4","packages":{"name":"x"}}',
    ]
    out = [(i + 1, f"landing/f{i}.jsonl", 1, t0 + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    # A redelivery of the first line, arriving much later.
    out.append((100, "landing/f0.jsonl", 1, t0 + dt.timedelta(days=40), bodies[0]))
    return out


def _land(spark, folder, batches):
    """Write each batch as its own file, in arrival order."""
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, DROPS).coalesce(1).write.mode("append").parquet(folder)


def test_drop_stream_restart_loads_each_drop_once(spark, tmp_path):
    drops = _made_up_drops()
    landing = str(tmp_path / "landing")
    target = str(tmp_path / "out")
    _land(spark, landing, [drops[:3], drops[3:5]])
    S.stream_sbom_drops(S.read_drop_stream(spark, landing, files_per_batch=1), target)
    _land(spark, landing, [drops[5:]])
    S.stream_sbom_drops(S.read_drop_stream(spark, landing, files_per_batch=1), target)
    got = S.loaded_documents(spark, target)
    want = loaded_drops(spark.createDataFrame(drops, DROPS))
    assert rows(got) == rows(want)
    assert spark.read.parquet(f"{target}/quarantine").count() == 2


def test_wide_and_name_streams_equal_batch(spark, tmp_path):
    drops = _made_up_drops()
    landing = str(tmp_path / "landing")
    _land(spark, landing, [drops[:2], drops[2:4], drops[4:]])
    batch = loaded_drops(spark.createDataFrame(drops, DROPS))
    S.stream_wide_snapshot(S.read_drop_stream(spark, landing, files_per_batch=1), str(tmp_path / "wide"),
                           dt.date(2025, 9, 1))
    got = spark.read.parquet(str(tmp_path / "wide" / "adoption_wide_history"))
    want = adoption_wide(batch, dt.date(2025, 9, 1))
    assert rows(got.select(*want.columns)) == rows(want)
    S.stream_name_adoption(S.read_drop_stream(spark, landing, files_per_batch=1), str(tmp_path / "names"))
    counts = {r.dependency_name: r.project_count for r in spark.read.parquet(str(tmp_path / "names" / "counts")).collect()}
    assert counts == {"a": 3, "b": 1, "c": 1, "d": 0}


def test_request_stream_answers_each_request_once(spark, tmp_path):
    long = spark.createDataFrame(
        [("name", "a", 1, 2, 0.5, 0.0, dt.date(2025, 1, 31)), ("name", "a", 2, 2, 1.0, 1.0, dt.date(2025, 2, 28))],
        "metric_level string, dependency_id string, project_count long, total_project_count long, "
        "relative_distribution double, percentile_rank double, run_date date")
    schema = ("request_id long, received_at timestamp, target string, dependency_ids array<string>, "
              "dependency_names array<string>, dependency_versions array<string>")
    t = dt.datetime(2025, 3, 1)
    landing = str(tmp_path / "requests")
    for batch in ([(1, t, "long", ["a", "a", "zz"], None, None)], [(2, t, "long", ["zz"], None, None)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        S.stream_request_answers(long, S.read_request_stream(spark, landing), str(tmp_path / "out"))
    got = rows(spark.read.parquet(str(tmp_path / "out" / "answers")).drop("batch_id"))
    assert got == sorted([(1, "ok", "a", 1.0, 1.0, "2025-02-28"), (2, "not_found", None, None, None, None)],
                         key=repr)


def test_streams_survive_a_first_batch_without_a_valid_drop(spark, tmp_path):
    drops = _made_up_drops()
    landing = str(tmp_path / "landing")
    _land(spark, landing, [drops[2:3], drops[:2] + drops[3:]])
    want = loaded_drops(spark.createDataFrame(drops, DROPS))
    read = lambda: S.read_drop_stream(spark, landing, files_per_batch=1)
    S.stream_sbom_drops(read(), str(tmp_path / "docs"))
    assert rows(S.loaded_documents(spark, str(tmp_path / "docs"))) == rows(want)
    S.stream_wide_snapshot(read(), str(tmp_path / "wide"), dt.date(2025, 9, 1))
    got = spark.read.parquet(str(tmp_path / "wide" / "adoption_wide_history"))
    wide = adoption_wide(want, dt.date(2025, 9, 1))
    assert rows(got.select(*wide.columns)) == rows(wide)
    S.live_adoption_per_batch(usage_of(want.limit(0)), read(), str(tmp_path / "live"))
    last = spark.read.parquet(str(tmp_path / "live" / "published")).where("batch_id = 1")
    exact = name_ranking_from_usage(usage_of(want))
    assert rows(last.select(*exact.columns)) == rows(exact)
