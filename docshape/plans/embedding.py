"""What to embed: every way of nesting the order tables, sized from the flat rows.

An order document may hold its lines, its status history and its shipments, or leave any of them to a
collection of their own.  No document is built to compare them: a child's encoded bytes depend on its own row
alone, so each child table is reduced to a few sums per order, and all eight models come from one pass over
the orders.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshape.functions.bson import array_element_overhead, bson_document_size, element_size
from docshape.operators.modelling import distinct_rows
from docshape.plans.orders import HEADER_COLUMNS, MAX_DOCUMENT_BYTES, ORDER_KEY, distinct_headers
from docshape.sources.tables import SCHEMAS, read_tables

SHIPMENT_KEY = ["org_id", "shipment_id"]
# Arrays that an order document may hold, with the flag that tells whether a model embeds them.
ARRAYS = {"lines": "lines_embedded", "status_history": "history_embedded", "shipments": "shipments_embedded"}


def _rows_with_sizes(rows: DataFrame, table: str, parent_key: list[str], inner: Column | None = None) -> DataFrame:
    """Each row's parent key with its bytes as an array element (without that key) and as a document of its own."""
    schema = SCHEMAS[table]
    fields = [f.name for f in schema.fields if f.name not in parent_key]
    inner = F.lit(0) if inner is None else inner
    return rows.select(*parent_key, (bson_document_size(schema, fields, with_object_id=False) + inner).alias("element"),
                       (bson_document_size(schema) + inner).alias("document"))


def _shipments_with_sizes(shipment: DataFrame, shipment_event: DataFrame) -> DataFrame:
    events = _rows_with_sizes(distinct_rows(shipment_event), "shipment_event", SHIPMENT_KEY)
    per_shipment = events.groupBy(*SHIPMENT_KEY).agg(F.count(F.lit(1)).alias("_n"), F.sum("element").alias("_bytes"))
    held = distinct_rows(shipment).join(per_shipment, SHIPMENT_KEY, "left")
    n, size = F.coalesce("_n", F.lit(0)), F.coalesce("_bytes", F.lit(0))
    return _rows_with_sizes(held, "shipment", ORDER_KEY, element_size("events", array_element_overhead(n) + size))


def compare_models(header: DataFrame, line: DataFrame, history: DataFrame, shipment: DataFrame,
                   shipment_event: DataFrame) -> DataFrame:
    """Documents, bytes and largest document of the eight ways to embed an order's children.

    Children of unknown orders belong to no model.  Should several different headers share a key, each becomes a
    document with the same children, while separate collections hold those children once.
    """
    children = {
        "lines": _rows_with_sizes(distinct_rows(line), "order_line", ORDER_KEY),
        "status_history": _rows_with_sizes(distinct_rows(history), "order_status_history", ORDER_KEY),
        "shipments": _shipments_with_sizes(shipment, shipment_event),
    }
    base = bson_document_size(SCHEMAS["order_header"], HEADER_COLUMNS)
    orders = distinct_headers(header).select(*ORDER_KEY, base.alias("base")).groupBy(*ORDER_KEY).agg(
        F.collect_list("base").alias("headers"))
    for name, rows in children.items():
        orders = orders.join(rows.groupBy(*ORDER_KEY).agg(F.struct(
            F.count(F.lit(1)).alias("n"), F.sum("element").alias("elements"), F.sum("document").alias("documents"),
            F.max("document").alias("largest"), F.count_if(F.col("document") > MAX_DOCUMENT_BYTES).alias("oversized"),
        ).alias(name)), ORDER_KEY, "left")
    orders = orders.select(F.posexplode("headers").alias("copy", "base"), *children)

    def figure(name: str, part: str) -> Column:
        return F.coalesce(F.col(f"{name}.{part}"), F.lit(0))

    def separate(name: str, part: str) -> Column:
        return F.when(F.col("copy") == 0, figure(name, part)).otherwise(0)

    def total(parts: list[Column]) -> Column:
        return sum(parts[1:], parts[0])

    models, figures = list(product([False, True], repeat=len(ARRAYS))), [F.count(F.lit(1)).alias("orders")]
    for i, embeds in enumerate(models):
        inside = [name for name, embedded in zip(ARRAYS, embeds) if embedded]
        outside = [name for name in ARRAYS if name not in inside]
        order = total([F.col("base"), *[
            element_size(a, array_element_overhead(figure(a, "n")) + figure(a, "elements")) for a in inside]])
        figures += [
            F.sum(total([F.lit(1), *[separate(a, "n") for a in outside]])).alias(f"documents{i}"),
            F.sum(total([order, *[separate(a, "documents") for a in outside]])).alias(f"bytes{i}"),
            F.max(F.greatest(order, F.lit(0), *[figure(a, "largest") for a in outside])).alias(f"largest{i}"),
            F.sum(total([(order > MAX_DOCUMENT_BYTES).cast("int"), *[separate(a, "oversized") for a in outside]])).alias(f"oversized{i}"),
        ]

    def whole(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return orders.agg(*figures).select(F.inline(F.array(*[F.struct(
        *[F.lit(embedded).alias(flag) for flag, embedded in zip(ARRAYS.values(), embeds)],
        whole(f"documents{i}").alias("documents"), whole(f"bytes{i}").alias("bytes"),
        whole(f"largest{i}").alias("largest_bytes"), whole(f"oversized{i}").alias("oversized"),
        F.when(F.col("orders") > 0, F.col(f"documents{i}") / F.col("orders")).alias("documents_per_order"),
    ) for i, embeds in enumerate(models)])))


def compare_document_models(spark: SparkSession, root: str) -> DataFrame:
    """Choose what to embed: the eight models of the order tables with their documents, bytes and largest document."""
    tables = read_tables(spark, root, "order_header", "order_line", "order_status_history", "shipment", "shipment_event")
    return compare_models(*tables.values())
