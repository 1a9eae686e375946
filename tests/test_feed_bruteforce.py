"""Feed and case-file jobs against plain-Python versions of their rules over the same rows."""

import datetime
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from docshape.plans import cases, feed
from docshape.streaming import jobs

UTC = datetime.timezone.utc


def _naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def _feed(root):
    rows = pq.read_table(f"{root}/progress_events.parquet").to_pylist()
    out = []
    for i, r in enumerate(rows):
        try:
            obj = json.loads(r["line"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("type"), str) or not obj["type"]:
            continue
        ts = obj.get("ts")
        if isinstance(ts, (int, float)) and not isinstance(ts, bool):
            micros = int((Decimal(repr(ts)) * 1_000_000).to_integral_value())
            t = datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=micros)
        else:
            t = _naive(r["received_at"])
        payload = {k: v for k, v in obj.items() if k not in ("type", "ts", "id")}
        out.append({"received_at": _naive(r["received_at"]), "type": obj["type"], "ts": t,
                    "id": obj.get("id"), "has_id": obj.get("id") is not None, "case": payload.get("case"),
                    "payload": payload, "payload_text": json.dumps(payload, separators=(",", ":"), ensure_ascii=False)})
    return out


@pytest.fixture(scope="module")
def events(sf001):
    return _feed(sf001)


def test_ingest_matches(spark, sf001, events):
    got = feed.events_of(spark, sf001).collect()
    assert len(got) == len(events)
    want = sorted((e["received_at"], e["type"], e["ts"], e["case"], e["payload_text"]) for e in events)
    assert sorted((r.received_at, r.type, r.ts, r.case, r.payload) for r in got) == want
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) or len([e for e in events if e["has_id"]]) > len(set(e["id"] for e in events if e["has_id"]))


def test_ingest_stream_sets_bad_lines_aside(spark, sf001, scratch):
    good = jobs.ingest_progress_events(spark, sf001, out=scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert good.count() + bad.count() == pq.read_metadata(f"{sf001}/progress_events.parquet").num_rows


def test_recent_events(spark, sf001, events):
    by_case = {}
    for e in events:
        if e["case"] is not None:
            by_case.setdefault(e["case"], []).append(e)
    want = set()
    for case, es in by_case.items():
        # the generated ids of id-less events are compared through the Spark output below
        es = sorted(es, key=lambda e: (e["received_at"], e["id"] or "", e["payload_text"]))[-500:]
        for i, e in enumerate(es):
            want.add((case, i + 1, e["received_at"], e["type"]))
    got = {(r.case, r.position, r.received_at, r.type) for r in feed.recent_events(spark, sf001).collect()}
    assert got == want


def test_text_segments(spark, sf001, events):
    runs = {}
    for e in events:
        rid = e["payload"].get("run_id")
        if rid is not None:
            runs.setdefault(rid, []).append(e)
    want = set()
    for rid, es in runs.items():
        segments, open_seg = [], None
        for e in sorted(es, key=lambda e: (e["received_at"], e["id"] or "")):
            if e["type"] != "assistant_text":
                open_seg = None
                continue
            text = e["payload"].get("text") or ""
            if open_seg is None:
                open_seg = ["", 0, e["received_at"], e["received_at"]]
                segments.append(open_seg)
            open_seg[0] += text
            open_seg[1] += text != ""
            open_seg[3] = e["received_at"]
        want |= {(rid, i, *seg) for i, seg in enumerate((s for s in segments if s[1]), 1)}
    got = {(r.run_id, r.segment, r.text, r.fragments, r.started_at, r.ended_at) for r in feed.coalesce_text_runs(spark, sf001).collect()}
    assert got == want


def test_approval_changes(spark, sf001, events):
    by_case = {}
    for e in events:
        if e["type"] == "approval_changed" and e["case"] is not None:
            by_case.setdefault(e["case"], []).append(e)
    want = set()
    for case, es in by_case.items():
        last, n = object(), 0
        for e in sorted(es, key=lambda e: (e["received_at"], e["id"] or "")):
            s = e["payload"].get("status")
            if s != last:
                n += 1
                want.add((case, n, s, e["received_at"]))
            last = s
    got = {(r.case, r.ordinal, r.status, r.received_at) for r in feed.approval_changes(spark, sf001).collect()}
    assert got == want


def _user_colls(p):
    return [c for c in (p.get("collections") or []) if not c.get("ns", "").split(".", 1)[-1].startswith("system.")]


def test_database_stats_and_settling(spark, sf001, events):
    polls = [e for e in events if e["type"] == "db_stats" and e["has_id"]]
    want_db = set()
    for e in polls:
        cs = _user_colls(e["payload"])
        objects = sum(c.get("count") or 0 for c in cs)
        data = sum(c.get("size") or 0 for c in cs)
        want_db.add((e["id"], e["case"], objects, data, sum(c.get("storageSize") or 0 for c in cs),
                     sum(c.get("totalIndexSize") or 0 for c in cs), None if objects == 0 else round(data / objects, 6)))
    got_db = {(r.event_id, r.case, r.objects, r.dataSize, r.storageSize, r.indexSize,
               None if r.avgObjSize is None else round(r.avgObjSize, 6)) for r in feed.database_stats(spark, sf001).collect()}
    assert got_db == want_db
    by_case = {}
    for e in polls:
        by_case.setdefault(e["case"], []).append(e)
    want = set()
    for case, es in by_case.items():
        es = sorted(es, key=lambda e: (e["payload"].get("poll"), e["received_at"], e["id"]))
        chosen, settled, counter, prev = es[-1], False, 0, None
        for e in es:
            p = e["payload"]
            cs = _user_colls(p)
            fp = (p.get("storageSize") or 0, p.get("indexSize") or 0,
                  tuple(sorted((c["ns"].split(".", 1)[-1], c.get("storageSize") or 0, c.get("totalIndexSize") or 0) for c in cs)))
            stale = any((c.get("count") or 0) > 0 and (c.get("size") or 0) > 8192 and (c.get("storageSize") or 0) <= 4096 for c in cs)
            if not stale and prev is not None and fp == prev:
                counter += 1
                if counter >= 2:
                    chosen, settled = e, True
                    break
            else:
                counter = 0
            prev = fp
        want.add((case, chosen["id"], chosen["payload"].get("poll"), settled))
    got = {(r.case, r.event_id, r.poll, r.settled) for r in feed.settled_stats(spark, sf001).collect()}
    assert got == want


def test_hourly_counts(spark, sf001, events):
    want = {}
    for e in events:
        k = (e["ts"].replace(minute=0, second=0, microsecond=0), e["type"])
        n, late = want.get(k, (0, 0))
        want[k] = (n + 1, late + (e["received_at"] > e["ts"] + datetime.timedelta(seconds=60)))
    got = {(r.window_start, r.type): (r.events, r.late) for r in feed.events_per_type_window(spark, sf001).collect()}
    assert got == want


def _case_files(root, kind):
    return [r for r in pq.read_table(f"{root}/case_files.parquet").to_pylist() if r["kind"] == kind]


def _obj(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def test_catalog_and_counts(spark, sf001):
    want = set()
    for r in _case_files(sf001, "intake"):
        v = _obj(r["content"])
        if v is None or not isinstance(v.get("productionRowCounts"), dict):
            continue
        name = v.get("useCaseName") if isinstance(v.get("useCaseName"), str) else None
        lat = v.get("queryLatencySlaMs")
        lat = float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None
        db = None if name is None else "sizing_" + re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
        for t, c in v["productionRowCounts"].items():
            whole = isinstance(c, (int, float)) and not isinstance(c, bool) and float(c).is_integer()
            want.add((r["case_name"], name, db, lat, t, int(c) if whole else None))
    got = {tuple(x) for x in cases.case_catalog(spark, sf001).collect()}
    assert got == want
    want = set()
    for r in _case_files(sf001, "sizing_inputs"):
        v = _obj(r["content"])
        if v is None:
            continue
        d = v.get("databaseProductionDocumentCount")
        if isinstance(d, int) and not isinstance(d, bool):
            want.add((r["case_name"], d, "explicit"))
        else:
            colls = v.get("collections") if isinstance(v.get("collections"), dict) else {}
            total = sum(c.get("productionDocumentCount") or 0 for c in colls.values() if isinstance(c, dict)
                        and isinstance(c.get("productionDocumentCount"), int))
            want.add((r["case_name"], total, "summed"))
    assert {tuple(x) for x in cases.production_document_count(spark, sf001).collect()} == want


def test_index_specs(spark, sf001):
    want = {}
    for r in _case_files(sf001, "index_spec"):
        v = _obj(r["content"])
        if v is None or not isinstance(v.get("indexes"), list):
            continue
        for i, ix in enumerate(v["indexes"]):
            keys = ix.get("keys") or []
            bad = any(not isinstance(k, list) or len(k) != 2 for k in keys)
            opts = ix.get("options") or {}

            def d(x):
                if isinstance(x, str):
                    return "1" if x.lower() == "asc" else "-1" if x.lower() == "desc" else x
                return "1" if x == 1 else "-1" if x == -1 else json.dumps(x)
            name = opts.get("name") or "_".join(k[0] for k in keys if isinstance(k, list) and k)
            want[(r["case_name"], i)] = (ix.get("collection"), name, None if bad else [(k[0], d(k[1])) for k in keys],
                                         bool(opts.get("unique", False)), bool(opts.get("sparse", False)),
                                         "key is not a pair" if bad else None)
    got = {(x.case_name, x.ordinal): (x.collection, x.name, None if x["keys"] is None else [(k.field, k.direction) for k in x["keys"]],
                                      x.unique, x.sparse, x.error) for x in cases.normalize_index_specs(spark, sf001).collect()}
    assert got == want
