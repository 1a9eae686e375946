"""Bring a migrated order collection up to date with few writes.

A newer extract is compared with the older one as flat rows: headers by key, lines as whole rows.  Lines that both
extracts hold cancel out before any array is built, so an order with very many lines costs what changed in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshape.operators.modelling import child_arrays, distinct_rows, empty_array_like
from docshape.plans.orders import (
    HEADER_COLUMNS, LINE_COLUMNS, LINE_FIELDS, LINE_ORDER, ORDER_KEY, distinct_headers, order_documents,
)
from docshape.session import new_run_dir
from docshape.sources.sinks import run_together, write_collection
from docshape.sources.tables import read_tables

VALUE_COLUMNS = [c for c in HEADER_COLUMNS if c not in ORDER_KEY]


def order_changes(old_header: DataFrame, old_line: DataFrame, header: DataFrame, line: DataFrame) -> DataFrame:
    """One row per order of the newer extract that is new or differs from the older one.

    ``changed_fields`` names the header columns that differ and ``values`` holds their new values (all of them for an
    insert, null where nothing changed).  Lines without a header in the newer extract change nothing.
    """
    new = distinct_headers(header).select(*ORDER_KEY, F.struct(*VALUE_COLUMNS).alias("new"))
    old = distinct_headers(old_header).select(*ORDER_KEY, F.struct(*VALUE_COLUMNS).alias("old"))
    orders = new.join(old, ORDER_KEY, "left")
    known = F.col("old").isNotNull()

    # Both extracts are put together as they are read, before any join: Spark takes a union of two joined tables for one
    # that is spread by key, which stops being so once it changes how one of them is joined.
    sides = line.select(*LINE_COLUMNS, F.lit(True).alias("sent"), F.lit(False).alias("held")).unionByName(
        old_line.select(*LINE_COLUMNS, F.lit(False).alias("sent"), F.lit(True).alias("held")))
    lines = sides.groupBy(*LINE_COLUMNS).agg(F.max("sent").alias("sent"), F.max("held").alias("held"))
    # Lines of the older extract count only for orders that it has a header of.
    keys = orders.select(*ORDER_KEY, known.alias("known")).distinct()
    changed = lines.join(keys, ORDER_KEY).withColumn("held", F.col("held") & F.col("known")).filter("sent <> held")
    for side, into in [("sent", "lines_added"), ("held", "lines_removed")]:
        part = changed.filter(side)
        orders = orders.join(child_arrays(part, ORDER_KEY, into, LINE_FIELDS, LINE_ORDER, distinct=False), ORDER_KEY, "left")
        orders = orders.withColumn(into, F.coalesce(into, empty_array_like(orders, into)))

    def differs(name: str) -> Column:
        return known & ~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))

    fields = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(VALUE_COLUMNS)]))
    values = F.struct(*[F.when(~known | differs(c), F.col(f"new.{c}")).alias(c) for c in VALUE_COLUMNS])
    found = orders.select(
        *ORDER_KEY, F.when(known, "update").otherwise("insert").alias("operation"), fields.alias("changed_fields"),
        values.alias("values"), "lines_added", "lines_removed")
    return found.filter((F.col("operation") == "insert") | (F.size("changed_fields") > 0)
                        | (F.size("lines_added") > 0) | (F.size("lines_removed") > 0))


def apply_order_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """The order collection after ``changes``; applying them again changes nothing more."""
    takes_new = F.col("operation").eqNullSafe("insert")
    merged = docs.drop("lines").withColumn("held", F.lit(True)).join(
        changes.select(*ORDER_KEY, "operation", "changed_fields", "values"), ORDER_KEY, "full").filter(F.col("held") | takes_new)
    header = merged.select(*ORDER_KEY, *[
        F.when(takes_new | F.coalesce(F.array_contains("changed_fields", c), F.lit(False)), F.col(f"values.{c}"))
        .otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS])

    def lines(rows: DataFrame, array: str) -> DataFrame:
        return rows.select(*ORDER_KEY, F.inline(array)).select(*LINE_COLUMNS)

    # The latest word on a line counts: removed lines go, added ones come, and held ones stay.
    ranked = lines(docs, "lines").withColumn("word", F.lit(0)).unionByName(
        lines(changes, "lines_removed").withColumn("word", F.lit(1))).unionByName(
        lines(changes, "lines_added").withColumn("word", F.lit(2)))
    kept = ranked.groupBy(*LINE_COLUMNS).agg(F.max("word").alias("word")).filter("word <> 1")
    return order_documents(header, kept)


def derive_order_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare two extracts and return what changed per order.

    Written under ``out``: ``updates`` with the new values of changed fields, and ``inserts`` with whole documents.
    """
    out = out or new_run_dir(spark, "derive_order_updates")
    tables = read_tables(spark, root, "order_header", "order_line", "order_header_update", "order_line_update")
    write_collection(order_changes(*tables.values()), f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    inserts = changes.filter("operation = 'insert'").select(*ORDER_KEY, "values.*", F.col("lines_added").alias("lines"))
    run_together({"updates": lambda: write_collection(changes.filter("operation = 'update'"), f"{out}/updates"),
                  "inserts": lambda: write_collection(inserts, f"{out}/inserts")})
    return changes.drop("values")
