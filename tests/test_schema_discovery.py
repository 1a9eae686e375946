"""Embedding choices, order updates, payload schemas, relationships and column mapping against plain-Python versions."""

import json
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docshape.functions.bson import bson_document_size
from docshape.operators.ddl import table_definitions
from docshape.plans import cases, embedding, feed, orders, updates
from docshape.sources.tables import SCHEMAS, read_table
from tests.compare import rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(root, table):
    """Distinct rows of a table as dictionaries."""
    columns = [f.name for f in SCHEMAS[table].fields]
    found = {tuple(r[c] for c in columns) for r in pq.read_table(f"{root}/{table}.parquet").to_pylist()}
    return [dict(zip(columns, row)) for row in found]


# Encoded bytes of a value by its Python type: int32, double and the like; 8-byte integers are wrapped in Long.
class Long(int):
    pass


def _bytes(value):
    if value is None:
        return 0
    if isinstance(value, str):
        return 5 + len(value.encode())
    if isinstance(value, dict):
        return 5 + sum(2 + len(k) + _bytes(v) for k, v in value.items())
    if isinstance(value, list):
        return _bytes({str(i): v for i, v in enumerate(value)})
    return {"Long": 8, "int": 4, "datetime": 8, "Decimal": 16}[type(value).__name__]


def test_embedding_models_against_built_documents(spark, root):
    tables = {t: _rows(root, t) for t in ["order_header", "order_line", "order_status_history", "shipment", "shipment_event"]}
    for table, column in [("order_status_history", "seq"), ("shipment_event", "event_seq")]:
        for r in tables[table]:
            r[column] = None if r[column] is None else Long(r[column])

    def without(row, *names):
        return {k: v for k, v in row.items() if k not in names}

    events = defaultdict(list)
    for r in tables["shipment_event"]:
        events[r["org_id"], r["shipment_id"]].append(without(r, "org_id", "shipment_id"))
    for r in tables["shipment"]:
        r["events"] = events[r["org_id"], r["shipment_id"]]
    children = {a: defaultdict(list) for a in embedding.ARRAYS}
    for array, table in zip(children, ["order_line", "order_status_history", "shipment"]):
        for r in tables[table]:
            children[array][r["org_id"], r["order_id"]].append(r)

    object_id = 2 + len("_id") + 12
    want = []
    for embeds in product([False, True], repeat=3):
        sizes = []
        for header in tables["order_header"]:
            key, document = (header["org_id"], header["order_id"]), dict(header)
            for array, embedded in zip(children, embeds):
                if embedded:
                    document[array] = [without(r, "org_id", "order_id") for r in children[array][key]]
                else:
                    sizes += [_bytes(r) + object_id for r in children[array][key]]
            sizes.append(_bytes(document) + object_id)
        want.append((*embeds, len(sizes), sum(sizes), max(sizes), sum(s > 1 << 24 for s in sizes), round(len(sizes) / len(tables["order_header"]), 6)))
    assert rows_of(embedding.compare_document_models(spark, root)) == sorted(want, key=repr)


def test_embedding_models_without_orders(spark):
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ["order_header", "order_line", "order_status_history", "shipment", "shipment_event"]]
    found = embedding.compare_models(*empty).collect()
    assert len(found) == 8 and all(tuple(r)[3:] == (0, 0, 0, 0, None) for r in found)


def test_order_updates_lead_to_the_new_documents(spark, root, scratch):
    old = orders.order_documents_from(spark, root)
    new = orders.order_documents(read_table(spark, root, "order_header_update"), read_table(spark, root, "order_line_update"))
    result = updates.derive_order_updates(spark, root, scratch).collect()
    changes = spark.read.parquet(f"{scratch}/changes")
    before = {(r.org_id, r.order_id): r for r in old.collect()}
    after = {(r.org_id, r.order_id): r for r in new.collect()}

    want = {}
    for key, doc in after.items():
        held = before.get(key)
        lines = held.lines if held else []
        change = ("update" if held else "insert",
                  sorted(c for c in doc.asDict() if c != "lines" and held and doc[c] != held[c]),
                  [x for x in doc.lines if x not in lines], [x for x in lines if x not in doc.lines])
        if not held or any(change[1:]):
            want[key] = change
    assert want == {(r.org_id, r.order_id): (r.operation, r.changed_fields, r.lines_added, r.lines_removed) for r in result}
    assert {r.operation for r in result} == {"insert", "update"}

    once = updates.apply_order_changes(old, changes)
    twice = updates.apply_order_changes(once, changes)
    assert rows_of(once) == sorted(rows_of(spark.createDataFrame(list((before | after).values()), old.schema)), key=repr)
    assert rows_of(twice) == rows_of(once)
    inserts = spark.read.parquet(f"{scratch}/inserts")
    assert inserts.schema.simpleString() == old.schema.simpleString()


def test_updates_to_null_and_unknown_orders(spark):
    def header(contract, total):
        return ("o", "1", "n1", "c", contract, "EUR", None, None, None, total)

    line = ("o", "1", 1, "s", "p", 2, None, None)
    frames = [spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in [
        ("order_header", [header("k", None)]), ("order_line", [line, line]),
        ("order_header", [header(None, None)] * 2), ("order_line", [line, ("o", "unknown", 1, "s", "p", 2, None, None)])]]
    changes = updates.order_changes(*frames)
    (row,) = changes.collect()
    assert (row.operation, row.changed_fields, row.lines_added, row.lines_removed) == ("update", ["contract_id"], [], [])
    (doc,) = updates.apply_order_changes(orders.order_documents(*frames[:2]), changes).collect()
    assert doc.contract_id is None and doc.order_number == "n1" and len(doc.lines) == 1
    assert updates.apply_order_changes(orders.order_documents(*frames[:2]).limit(0), changes).count() == 0


def test_order_updates_do_not_depend_on_how_tables_are_joined(spark, scratch):
    def write(name, orders_from, orders_to, total):
        keys = spark.range(orders_from, orders_to).select(F.lit("o").alias("org_id"), F.col("id").cast("string").alias("order_id"))
        lines = keys.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("line_number"))
        for table, rows, values in [("order_header", keys, {"order_total": F.lit(total)}), ("order_line", lines, {"sku": F.col("order_id")})]:
            schema = SCHEMAS[table]
            rows.select(*[(F.col(f.name) if f.name in rows.columns else values.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                          for f in schema]).write.parquet(f"{scratch}/in/{table}{name}.parquet")

    # Orders 1900 to 1999 are sent again unchanged, 2000 to 2099 are new.
    write("", 0, 2000, 1)
    write("_update", 1900, 2100, 1)
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {s: spark.conf.get(s, None) for s in settings}
    try:
        for limit in ["-1", "2k", "5k", "10k", "20k", "50k", "200k", "10m"]:
            for s, value in zip(settings, [limit, "5k"]):
                spark.conf.set(s, value)
            found = updates.derive_order_updates(spark, f"{scratch}/in", f"{scratch}/{limit}").collect()
            assert {(int(r.order_id), r.operation, len(r.lines_added)) for r in found} == {(i, "insert", 2) for i in range(2000, 2100)}, limit
    finally:
        for s, value in before.items():
            spark.conf.unset(s) if value is None else spark.conf.set(s, value)


# Payloads made up for the test.
PAYLOADS = [
    ('{"a": 1, "stops": [{"code": "é"}, {"code": "long"}, {"code": 5.0}], "b": null}', [
        ("a", "integer", None), ("stops", "array", None), ("stops[]", "object", None), ("stops[].code", "string", 4),
        ("stops[].code", "integer", None), ("b", "null", None)]),
    ('{"a": 1, "a": "x\\n"}', [("a", "string", 2)]),
    ('{"a": [[true, 0.5, 1e2, 12e-1]]}', [("a", "array", None), ("a[]", "array", None), ("a[][]", "boolean", None),
                                          ("a[][]", "number", None), ("a[][]", "integer", None)]),
    ("{}", []), ('{"a": NaN}', None), ("[1]", None), ("{", None), ("", None), (None, None), ("[" * 100_000, None),
    ('{"\\ud800": "\\ud800"}', [("?", "string", 3)]),
]


def test_table_definitions():
    script = """-- it's a comment, CREATE TABLE NO (a INT);
    create table Item ( id VARCHAR (36) PRIMARY KEY, -- key, of (the) row
      price decimal(18, 4) DEFAULT 0 NOT  NULL, note TEXT DEFAULT 'a,b) NOT NULL', check_digit INT,
      CHECK (price IN (1, 2)), UNIQUE (note) );
    CREATE TABLE Part (item_id INT, no INT, CONSTRAINT pk PRIMARY KEY (item_id, no DESC)); CREATE TABLE broken (a INT"""
    assert table_definitions(script) == [
        ("Item", ["id"], [("id", "VARCHAR(36)", True), ("price", "DECIMAL(18,4)", True), ("note", "TEXT", False), ("check_digit", "INT", False)]),
        ("Part", ["item_id", "no"], [("item_id", "INT", True), ("no", "INT", True)])]
    assert table_definitions(None) == table_definitions("") == []


def _case_tables(spark, folder, files, lines=()):
    spark.createDataFrame([(case, f"{case}/{i}", kind, content) for i, (case, kind, content) in enumerate(files)],
                          "case_name string, path string, kind string, content string").withColumn(
        "modified_at", F.lit("2025-01-01").cast("timestamp")).write.parquet(f"{folder}/case_files.parquet")
    spark.createDataFrame([(json.dumps(line),) for line in lines], "line string").select(
        F.lit("2025-01-02").cast("timestamp").alias("received_at"), "line").write.parquet(f"{folder}/progress_events.parquet")
    return folder


def test_source_columns_follow_the_model(spark, scratch):
    # Case files made up for the test.
    model = {"collections": {"bills": {"anchorTable": "Bill"}}, "embedded": {"bill_row": {"embeddedInCollection": "bills", "parentTable": "BILL"}}}
    root = _case_tables(spark, scratch, [
        ("a", "ddl", "CREATE TABLE BILL (old INT); CREATE TABLE LOOSE (x FLOAT)"),
        ("a", "ddl", "CREATE TABLE BILL (id BIGINT PRIMARY KEY, at TIMESTAMP); CREATE TABLE BILL_ROW (ID BIGINT NOT NULL, no INT, PRIMARY KEY (id, no))"),
        ("a", "sizing_inputs", json.dumps(model))])
    assert rows_of(cases.map_source_columns(spark, root)) == sorted([
        ("a", "BILL", "id", "BIGINT", True, "bills", False, "id", "long"),
        ("a", "BILL", "at", "TIMESTAMP", False, "bills", False, "at", "date"),
        ("a", "BILL_ROW", "ID", "BIGINT", True, "bills", True, None, "long"),
        ("a", "BILL_ROW", "no", "INT", True, "bills", True, "no", "int"),
        ("a", "LOOSE", "x", "FLOAT", False, None, None, None, None)], key=repr)


def test_models_are_reused_between_equal_schemas(spark, scratch):
    # Case files and approvals made up for the test.
    root = _case_tables(spark, scratch, [
        ("a", "ddl", "CREATE TABLE T (x INT, y INT)"), ("b", "ddl", "create table t (Y int, -- last\n X int)"),
        ("c", "ddl", "CREATE TABLE T (x INT, y INT)"), ("d", "ddl", "CREATE TABLE T (x INT NOT NULL, y INT)"), ("e", "ddl", ""), ("f", "intake", "{}")],
        [{"type": "approval_changed", "case": c, "ts": 1.0, "status": "Approved"} for c in ["b", "c", "e"]])
    assert rows_of(feed.reuse_approved_models(spark, root)) == [
        ("a", 3, "missing", "b"), ("b", 3, "approved", None), ("c", 3, "approved", None), ("d", 1, "missing", None),
        ("e", 1, "approved", None), ("f", 1, "missing", None)]


def test_mapped_columns_of_tables(spark, root):
    mapped = cases.map_source_columns(spark, root)
    assert mapped.count() == mapped.select("case_name", "table_name", "column_name").distinct().count() > 0
    assert mapped.filter("field IS NOT NULL AND collection IS NULL").count() == 0
