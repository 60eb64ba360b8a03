"""JSON drop validation, quarantine and once-only loading, checked against plain Python."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from depadopt.plans.ingest import ingest_drops
from depadopt.sources.drops import append_new, loaded_drops, quarantined_drops, read_drops
from depadopt.schemas import DROPS


def _python_reason(payload):
    if payload is None or payload == "":
        return "empty"
    text = payload[1:] if payload.startswith("﻿") else payload
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    ns = value.get("documentNamespace")
    pk = value.get("packages")
    if ns is not None and not isinstance(ns, str):
        return "bad_type"
    if pk is not None:
        if not isinstance(pk, list):
            return "bad_type"
        for e in pk:
            if e is None:
                continue
            if not isinstance(e, dict):
                return "bad_type"
            for k in ("name", "versionInfo"):
                if e.get(k) is not None and not isinstance(e[k], str):
                    return "bad_type"
    return None


# Made-up payloads, including deliberately broken ones.
PAYLOADS = [
    '{"documentNamespace":"ns1","packages":[{"name":"a","versionInfo":"1"},null]}',
    '﻿{"documentNamespace":"ns2","packages":[{"name":"b"}]}',
    '{"documentNamespace":"ns3","packages":[{"name":"c","VersionInfo":"1"}],"dataLicense":"CC0-1.0"}',
    '{"documentNamespace":"ns4","packages":{"name":"x"}}',
    '{"documentNamespace":"ns5","packages":[{"name":"d","versionInfo":2}]}',
    '{"documentNamespace":7}',
    '{"packages":[1]}',
    '{"documentNamespace":"ns6","packages":[{"name":"e"',
    "<html>502 Bad Gateway</html>",
    "null", "[]", "12", '"text"', "{}", "", None, "\x00\x00",
    '{"documentNamespace":"ns7","packages":[]} garbage', '{"documentNamespace":"ns8"}{"documentNamespace":"ns9"}',
    '{"documentNamespace":"ns10","documentNamespace":"ns10","packages":[]}',
    '{"documentNamespace":"ns11","packages":[],"extra":' + "7" * 1200 + "}",
    '{ "documentNamespace" : "caf\\u00e9" , "packages" : [ ] }',
    '{"documentNamespace":"ns12"},{"documentNamespace":"ns13"}]', '{"documentNamespace":"ns14"}]', "{'documentNamespace':'ns15'}",
    '{"documentNamespace":"ns16","extra":"a\tb"}', '{"documentNamespace":"ns17","extra":01}',
    '{"documentNamespace":"ns18","extra":' + "[" * 1500 + "]" * 1500 + "}",
]


def _frame(spark, payloads, repeat_first=True):
    t0 = dt.datetime(2025, 7, 1)
    rows = [(i + 1, f"landing/f{i}.jsonl", 1, t0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    if repeat_first:
        rows.append((1000, "landing/f0.jsonl", 1, t0 + dt.timedelta(days=30), payloads[0]))
    return spark.createDataFrame(rows, DROPS)


def test_reasons_match_python(spark):
    df = _frame(spark, PAYLOADS, repeat_first=False)
    got = {r.drop_id: r.reason for r in quarantined_drops(df).collect()}
    want = {i + 1: _python_reason(p) for i, p in enumerate(PAYLOADS) if _python_reason(p)}
    assert got == want


def test_loaded_once_with_exact_fields(spark):
    loaded = {r.drop_id: r.sbom for r in loaded_drops(_frame(spark, PAYLOADS)).collect()}
    assert 1000 not in loaded and set(loaded) == {1, 2, 3, 14, 20, 21, 22, 28}
    assert [None if p is None else (p.name, p.versionInfo) for p in loaded[1].packages] == [("a", "1"), None]
    assert loaded[3].packages[0].versionInfo is None
    assert loaded[14].documentNamespace is None and loaded[14].packages is None
    assert loaded[22].documentNamespace == "café"


def test_stored_drops_cover_every_drop_once(spark, data_dir):
    drops = read_drops(spark, os.path.join(data_dir, "sf0.01", "sbom_drops.parquet"))
    q = quarantined_drops(drops).select("drop_id")
    l_ids = loaded_drops(drops).select("drop_id")
    every = drops.select("drop_id")
    assert q.intersect(l_ids).count() == 0
    python = {r.drop_id: _python_reason(r.payload) for r in drops.collect()}
    assert {r.drop_id for r in q.collect()} == {k for k, v in python.items() if v}
    redelivered = every.subtract(q).subtract(l_ids).count()
    assert redelivered == drops.count() - q.count() - l_ids.count()


def test_long_payload_is_loaded(spark):
    payload = json.dumps({"documentNamespace": "ns", "packages": [{"name": "a", "filler": "x" * 30_000_000}]})
    loaded = loaded_drops(_frame(spark, [payload], repeat_first=False)).collect()
    assert [r.sbom.packages[0].name for r in loaded] == ["a"]


def test_payload_behind_much_white_space_is_loaded(spark):
    payloads = [" \n\t\r" * 100 + '{"documentNamespace":"ns"}', "\n" * 200 + "[]"]  # made up
    drops = _frame(spark, payloads, repeat_first=False)
    assert [r.sbom.documentNamespace for r in loaded_drops(drops).collect()] == ["ns"]
    assert [(r.drop_id, r.reason) for r in quarantined_drops(drops).collect()] == [(2, "not_object")]


def test_loading_resumes_after_a_stop_in_the_first_write(spark, tmp_path):
    target = tmp_path / "documents"
    (target / "_temporary").mkdir(parents=True)  # what an unfinished write leaves
    drops = loaded_drops(_frame(spark, PAYLOADS))
    once = append_new(drops, str(target), ["drop_id"]).count()
    assert once == drops.count() and append_new(drops, str(target), ["drop_id"]).count() == once


def test_redelivery_in_a_later_table_is_not_loaded_again(spark, tmp_path):
    first = _frame(spark, PAYLOADS, repeat_first=False)
    later = first.withColumn("drop_id", F.col("drop_id") + 5000).withColumn("received_at", F.col("received_at") + F.expr("interval 40 days"))
    more = _frame(spark, ['{"documentNamespace":"new"}'], repeat_first=False).withColumn("drop_id", F.lit(9000).cast("long"))
    targets = [str(tmp_path / "documents"), str(tmp_path / "quarantine")]
    once = {r.drop_id for r in ingest_drops(first, *targets).collect()}
    assert {r.drop_id for r in ingest_drops(later.union(more), *targets).collect()} == once | {9000}
