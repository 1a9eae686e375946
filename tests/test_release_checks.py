"""Checks between modelling and sizing, and the log of runs, against plain-Python versions of their rules."""

import datetime
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from docshape.operators.asof import asof_latest
from docshape.plans import cases, feed, orders
from tests.compare import assert_same, duck

T0 = datetime.datetime(2025, 3, 1, 12)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture()
def made_up(spark, scratch):
    """Writes made-up case files and feed lines as tables."""

    def write(files=(), lines=()):
        rows = [(case, f"{case}/{i}", kind, content if isinstance(content, str) else json.dumps(content), T0 + datetime.timedelta(hours=hour))
                for i, (case, kind, content, hour) in enumerate(files)]
        spark.createDataFrame(rows, "case_name string, path string, kind string, content string, modified_at timestamp").write.parquet(f"{scratch}/case_files.parquet")
        rows = [(T0 + datetime.timedelta(seconds=second), json.dumps(line)) for second, line in lines]
        spark.createDataFrame(rows, "received_at timestamp, line string").write.parquet(f"{scratch}/progress_events.parquet")
        return scratch

    return write


def _objects(root, kind):
    for r in pq.read_table(f"{root}/case_files.parquet").to_pylist():
        if r["kind"] == kind:
            try:
                content = json.loads(r["content"])
            except ValueError:
                continue
            if isinstance(content, dict):
                yield r, content


def test_shard_keys(spark, root):
    assert_same(orders.compare_shard_keys(spark, root), duck(root), orders.SHARD_KEYS_SQL)


def test_longer_shard_keys_never_hold_more(spark, root):
    found = {r.key_fields: r.largest_bytes for r in orders.compare_shard_keys(spark, root).collect()}
    assert all(found[longer] <= found["org_id"] for longer in found if longer.startswith("org_id, "))


def _served(root, legacy, specs):
    found = []
    for r in legacy:
        own, host = [], []
        for file, content in _objects(root, "sizing_inputs"):
            if file["case_name"] == r.case_name:
                own += [n for n, c in (content.get("collections") or {}).items() if (c.get("anchorTable") or "").lower() == r.collection]
                host += [e["embeddedInCollection"] for t, e in (content.get("embedded") or {}).items() if t.lower() == r.collection and e.get("embeddedInCollection")]
        target = min(own or host or [None])
        names = set()
        for s in specs:
            if (s.case_name, s.collection) == (r.case_name, target) and s.error is None:
                fields = [k.field for k in s.keys]
                if own:
                    serves = fields[:len(r.fields)] == r.fields
                else:
                    serves = fields[0].split(".")[-1] == r.fields[0] and ("." in fields[0] or s.unique)
                names |= {s.name} if serves else set()
        found.append((r.case_name, r.path, r.ordinal, r.index_name, target, tuple(sorted(names)), "no target" if target is None else "served" if names else "lost"))
    return sorted(found, key=repr)


def test_access_paths(spark, root):
    want = _served(root, cases.extract_indexes(spark, root).collect(), cases.normalize_index_specs(spark, root).collect())
    got = [(*r[:5], tuple(r.served_by), r.status) for r in cases.check_access_paths(spark, root).collect()]
    assert sorted(got, key=repr) == want


def test_access_paths_of_anchor_embedded_and_unmapped_tables(spark, made_up):
    ddl = "; ".join(f"CREATE INDEX {name} ON {table} ({fields})" for name, table, fields in [
        ("a1", "Orders", "org, placed"), ("a2", "orders", "placed"), ("e1", "LINE", "sku, qty"), ("e2", "LINE", "order_id"), ("e3", "LINE", "org"), ("u", "AUDIT", "x")])
    model = {"collections": {"orders": {"anchorTable": "ORDERS"}}, "embedded": {"line": {"embeddedInCollection": "orders"}}}
    keys = {"by_org": (["org", "placed", "total"], False), "by_sku": (["lines.sku"], False), "by_id": (["order_id"], True)}
    spec = {"indexes": [{"collection": "orders", "keys": [[f, 1] for f in fields], "options": {"name": n, "unique": u}} for n, (fields, u) in keys.items()]}
    root = made_up([("c", "ddl", ddl, 0), ("c", "sizing_inputs", model, 0), ("c", "index_spec", spec, 0)])
    got = {r.index_name: (r.status, r.served_by) for r in cases.check_access_paths(spark, root).collect()}
    assert got == {"a1": ("served", ["by_org"]), "a2": ("lost", []), "e1": ("served", ["by_sku"]), "e2": ("served", ["by_id"]), "e3": ("lost", []), "u": ("no target", [])}


def test_model_reconciliation_names_each_issue(spark, made_up):
    counts = {"A": 10, "B": 25, "C": 5, "D": "many", "E": 7, "F": 30, "G": 9}
    collections = {"a": {"anchorTable": "A", "disposition": "anchor", "productionDocumentCount": 10},
                   "c": {"anchorTable": "C", "disposition": "separate_collection", "productionDocumentCount": None},
                   "d": {"anchorTable": "D", "disposition": "anchor", "productionDocumentCount": 1},
                   "e": {"anchorTable": "E", "disposition": "anchor", "productionDocumentCount": 8},
                   "z": {"anchorTable": "A", "disposition": "ignored", "productionDocumentCount": 99}}
    embedded = {"B": {"parentTable": "A", "avgCardinality": 2.50005}, "F": {"parentTable": "missing", "avgCardinality": 1}}
    root = made_up([("c", "intake", {"productionRowCounts": {"old": 1}}, 0), ("c", "intake", {"productionRowCounts": counts}, 1), ("c", "intake", "{cut", 2),
                    ("c", "sizing_inputs", {"collections": collections, "embedded": embedded}, 0), ("no intake", "sizing_inputs", {"collections": collections}, 0)])
    got = {r.table_name: (r.case_name, r.placement, r.expected, r.modelled, r.issue) for r in cases.reconcile_case_model(spark, root).collect()}
    assert got == {
        "A": ("c", "anchor", 10, 10, None), "B": ("c", "embedded", 2.5, 2.50005, None), "C": ("c", "separate_collection", 5, None, "no figure"),
        "D": ("c", "anchor", None, 1, "not declared"), "E": ("c", "anchor", 7, 8, "differs"), "F": ("c", "embedded", None, 1, "not declared"),
        "G": ("c", None, 9, None, "not modelled")}


def test_run_log_of_finished_stuck_and_headless_runs(spark, made_up):
    lines = [(9, {"type": "run_finished", "ts": 1_740_830_460.5, "run_id": "r1", "agent_id": "g", "status": "ok"}),
             (8, {"type": "run_finished", "ts": 1_740_830_459, "run_id": "r1", "agent_id": "g", "status": "stopped"}),
             (1, {"type": "run_started", "ts": 1_740_830_400, "run_id": "r1", "agent_id": "g"}),
             *[(n, {"type": "tool_activity", "ts": 1_740_830_401, "run_id": "r1", "tool": "Read"}) for n in (2, 3)],
             (4, {"type": "tool_activity", "ts": 1_740_830_402, "run_id": "r1", "tool": "Bash"}),
             (5, {"type": "assistant_text", "run_id": "r1", "text": " \U0001f600é "}),
             (0, {"type": "session_started", "case": "c2", "agent_id": "g"}), (0, {"type": "session_started", "case": "c1", "agent_id": "g"}),
             (7, {"type": "run_started", "run_id": "stuck", "agent_id": "other"}), (7, {"type": "run_finished", "run_id": "headless", "status": None})]
    got = {r.run_id: tuple(r)[1:] for r in feed.report_agent_runs(spark, made_up(lines=lines)).collect()}
    start = datetime.datetime(2025, 3, 1, 12)
    assert got == {
        "r1": ("c1", "g", start, start + datetime.timedelta(seconds=60.5), "ok", 60.5, 2, ["Bash", "Read"], 4),
        "stuck": (None, "other", T0 + datetime.timedelta(seconds=7), None, "running", None, 0, [], 0),
        "headless": (None, None, None, T0 + datetime.timedelta(seconds=7), None, None, 0, [], 0)}


def test_gate_lists_what_stops_a_run(spark, made_up):
    intake = {"useCaseName": "x", "queryLatencySlaMs": 1, "productionRowCounts": {"A": 1}}
    spec = {"indexes": [{"collection": "a", "keys": [["x", 1]]}, {"collection": "a", "keys": [["x", 1], ["y", 1]]}]}
    root = made_up([("new", "ddl", "", 0), ("broken", "intake", "[]", 0), ("broken", "sizing_inputs", "{cut", 0), ("broken", "index_spec", "1", 0),
                    ("double", "intake", intake, 0), ("double", "index_spec", spec, 0)],
                   [(1, {"type": "approval_changed", "ts": 5, "case": c, "status": s}) for c, s in (("broken", "Approved"), ("double", "approved"), ("double", "pending"), ("gone", "x"))])
    got = {r.case_name: (r.approval_status, r.blockers, r.ready) for r in feed.gate_sizing_runs(spark, root).collect()}
    assert got["new"] == ("missing", ["not approved", "missing intake", "missing sizing_inputs", "missing index_spec"], False)
    assert got["broken"] == ("approved", ["invalid intake", "invalid sizing_inputs", "invalid index_spec"], False)
    assert got["double"][0] == "pending" and got["double"][1][0] == "not approved" and got["double"][1][-1] == "redundant index"
    assert set(got) == {"new", "broken", "double"}


def test_gate_agrees_with_the_checks_it_joins(spark, root):
    invalid = defaultdict(set)
    for r in cases.case_input_errors(spark, root).filter("NOT valid").collect():
        invalid[r.case_name].add(f"invalid {r.kind}")
    redundant = {r.case_name for r in cases.redundant_indexes(spark, root).collect()}
    rows = feed.gate_sizing_runs(spark, root).collect()
    assert {r.case_name for r in rows} == set(pq.read_table(f"{root}/case_files.parquet")["case_name"].to_pylist())
    for r in rows:
        assert {b for b in r.blockers if b in ("invalid intake", "invalid sizing_inputs")} == invalid[r.case_name]
        assert ("redundant index" in r.blockers) == (r.case_name in redundant)
        assert r.ready == (not r.blockers) and ("not approved" in r.blockers) == (r.approval_status != "approved")


def test_asof_takes_the_latest_row_and_breaks_ties_by_rule(spark):
    events = [(T0 + datetime.timedelta(minutes=m), i, f"v{i % 7}") for i, m in enumerate([5, 5, 5, 1, 90, 3000, 3000, 10_000])] + [(None, 99, "never")]
    asked = [(T0 + datetime.timedelta(minutes=m), m) for m in (0, 1, 4, 5, 89, 90, 2999, 3000, 9999, 20_000)] + [(None, -1)]
    right = spark.createDataFrame(events, "at timestamp, id int, value string").repartition(3)
    left = spark.createDataFrame(asked + asked[:2], "asked timestamp, n int").repartition(4)
    want = {}
    for at, n in asked:
        before = [e for e in events if at and e[0] and e[0] <= at]
        want[n] = max(before, key=lambda e: e[:2])[2] if before else None
    rows = asof_latest(left, right, "asked", "at", ["value"], ties=["id"]).collect()
    assert len(rows) == len(asked) and {r.n: r.asof and r.asof.value for r in rows} == want
