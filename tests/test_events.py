"""Event-feed operators on small made-up feeds."""

import datetime
import json


from docshape.operators import events as ev

T0 = datetime.datetime(2025, 3, 1, 12, 0, 0)


def _raw(spark, lines):
    rows = [(T0 + datetime.timedelta(seconds=i), line, f"ref:{i}") for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "received_at timestamp, line string, _row_ref string")


def _events(spark, objs):
    return ev.ingest_events(_raw(spark, [o if isinstance(o, str) else json.dumps(o) for o in objs]))


def test_parse_line():
    assert ev.parse_line("not json")[0] is False
    assert ev.parse_line('{"ts": 1}')[0] is False
    assert ev.parse_line('{"type": ""}')[0] is False
    ok, typ, micros, ident, case, payload = ev.parse_line('{"z": 1, "type": "t", "ts": 1742389675.964237, "a": [1, {"b": null}], "case": "c"}')
    assert (ok, typ, micros, ident, case) == (True, "t", 1742389675964237, None, "c")
    assert payload == '{"z":1,"a":[1,{"b":null}],"case":"c"}'


def test_ingest_defaults(spark):
    rows = _events(spark, [{"type": "a", "ts": None, "id": "x"}, {"type": "b"}, "cut {", {"type": "c", "ts": 0}]).collect()
    assert [r.type for r in rows] == ["a", "b", "c"]
    assert rows[0].ts == T0 and rows[1].id.startswith(ev.GENERATED_ID_PREFIX)
    assert rows[2].ts == datetime.datetime(1970, 1, 1)


def test_text_segments(spark):
    feed = [{"type": "assistant_text", "id": "1", "run_id": "r", "text": "Hello "},
            {"type": "assistant_text", "id": "2", "run_id": "r", "text": ""},
            {"type": "assistant_text", "id": "3", "run_id": "r", "text": "world"},
            {"type": "tool_activity", "id": "4", "run_id": "r", "tool": "Read"},
            {"type": "assistant_text", "id": "5", "run_id": "r", "text": " again"},
            {"type": "assistant_text", "id": "6", "run_id": "r", "text": ""}]
    rows = ev.coalesce_text_runs(_events(spark, feed)).orderBy("segment").collect()
    assert rows[1].ended_at - rows[1].started_at == datetime.timedelta(seconds=1)
    assert [(r.segment, r.text, r.fragments) for r in rows] == [(1, "Hello world", 2), (2, " again", 1)]


def test_approval_changes_emit_on_change(spark):
    feed = [{"type": "approval_changed", "id": str(i), "case": "c", "status": s} for i, s in enumerate("AABA")]
    rows = ev.approval_changes(_events(spark, feed)).orderBy("ordinal").collect()
    assert [r.status for r in rows] == ["A", "B", "A"]


def _poll(i, size, storage, coll_storage=None):
    return {"type": "db_stats", "id": f"p{i}", "case": "c", "poll": i, "objects": 500, "dataSize": size,
            "storageSize": storage, "indexSize": 4096,
            "collections": [{"ns": "d.m", "count": 500, "size": size, "storageSize": coll_storage or storage,
                             "totalIndexSize": 4096}]}


def test_staleness(spark):
    polls = [_poll(0, 460646, 4096), _poll(1, 460646, 143360), _poll(2, 4000, 4096)]
    stale = {r.event_id: r.stale for r in ev.poll_fingerprints(_events(spark, polls)).collect()}
    assert stale == {"p0": True, "p1": False, "p2": False}


def test_settles_on_third_equal_poll(spark):
    polls = [_poll(0, 500000, 100000), _poll(1, 500000, 143360), _poll(2, 500000, 143360), _poll(3, 500000, 143360),
             _poll(4, 500000, 143360)]
    r = ev.settled_stats(_events(spark, polls)).first()
    assert (r.event_id, r.settled) == ("p3", True)
    r = ev.settled_stats(_events(spark, polls[:3])).first()
    assert (r.event_id, r.settled) == ("p2", False)


def test_stage_progress(spark):
    steps = [f"s{i}" for i in range(1, 9)]
    feed = [{"type": "session_started", "id": "0", "case": "c"}] + [
        {"type": "pipeline_step", "id": str(i), "step": f"s{i}", "status": "ok"} for i in [1, 2, 3, 4, 6]]
    rows = {r.step: r.status for r in ev.stage_progress(_events(spark, feed), steps).collect()}
    assert (rows["s5"], rows["s6"], rows["s7"]) == ("active", "done", "pending")
    assert [rows[s] for s in steps[:4]] == ["done"] * 4


def test_hourly_windows_count_late_rows(spark):
    base = T0.replace(tzinfo=datetime.timezone.utc).timestamp()
    feed = [{"type": "x", "ts": base + 30}, {"type": "x", "ts": base - 7200}, {"type": "y", "ts": base}]
    rows = {(r.window_start, r.type): (r.events, r.late) for r in ev.events_per_type_window(_events(spark, feed)).collect()}
    assert rows[(datetime.datetime(2025, 3, 1, 12), "x")] == (1, 0)
    assert rows[(datetime.datetime(2025, 3, 1, 10), "x")] == (1, 1)


def test_no_line_stops_the_parse(spark):
    """Lines made up to break a parser: lone surrogates, impossible times, constants that are not JSON."""
    lines = ['{"type":"a","id":"\\ud83d","text":"\\ud83d"}', '{"type":"a","ts":1e300}', '{"type":"a","ts":99999999999999999}', '{"type":"a","ts":NaN}']
    raw = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = [r.p for r in raw.select(ev.parse_lines("line").alias("p")).collect()]
    assert [r.ok for r in rows] == [True, True, True, False]
    assert rows[0].id == "\\ud83d" and rows[1].ts_micros is None and rows[2].ts_micros is None
