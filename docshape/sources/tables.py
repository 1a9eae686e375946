"""Typed reads of the source tables.

Every table is read with an explicit schema, so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.  ``root`` is a folder holding ``<name>.parquet``
files or folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()
_L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column types of the order-fulfillment extracts and the migration-case tables.
SCHEMAS: dict[str, T.StructType] = {
    "order_header": _schema(
        ("org_id", _S), ("order_id", _S), ("order_number", _S), ("customer_id", _S),
        ("contract_id", _S), ("currency_code", _S), ("order_status", _S), ("placed_at", _TS),
        ("promised_ship_by", _TS), ("order_total", T.DecimalType(16, 2)),
    ),
    "order_line": _schema(
        ("org_id", _S), ("order_id", _S), ("line_number", _I), ("sku", _S), ("product_id", _S),
        ("qty_ordered", _I), ("unit_price", T.DecimalType(14, 4)), ("line_status", _S),
    ),
    "order_status_history": _schema(
        ("org_id", _S), ("order_id", _S), ("seq", _L), ("from_status", _S), ("to_status", _S),
        ("changed_at", _TS), ("changed_by", _S), ("reason_code", _S),
    ),
    "shipment": _schema(
        ("org_id", _S), ("shipment_id", _S), ("order_id", _S), ("warehouse_id", _S),
        ("carrier_code", _S), ("tracking_number", _S), ("shipment_status", _S), ("shipped_at", _TS),
    ),
    "shipment_event": _schema(
        ("org_id", _S), ("shipment_id", _S), ("event_seq", _L), ("event_type", _S),
        ("event_at", _TS), ("location_code", _S), ("payload_json", _S),
    ),
    "inventory_reservation": _schema(
        ("org_id", _S), ("reservation_id", _S), ("order_id", _S), ("order_line_number", _I),
        ("warehouse_id", _S), ("sku", _S), ("qty_reserved", _I), ("reserved_at", _TS),
        ("released_at", _TS),
    ),
    "inventory_position": _schema(
        ("org_id", _S), ("warehouse_id", _S), ("sku", _S), ("on_hand_qty", _I),
        ("reserved_qty", _I), ("last_counted_at", _TS),
    ),
    "contract_price": _schema(
        ("org_id", _S), ("contract_id", _S), ("customer_id", _S), ("contract_number", _S),
        ("currency_code", _S), ("valid_from", T.DateType()), ("valid_to", T.DateType()),
        ("status", _S), ("price_line_id", _S), ("sku", _S), ("unit_price", T.DecimalType(14, 4)),
        ("min_qty", _I),
    ),
    "promotion_sku": _schema(
        ("org_id", _S), ("promotion_id", _S), ("promo_code", _S), ("discount_type", _S),
        ("discount_value", T.DecimalType(12, 4)), ("starts_at", _TS), ("ends_at", _TS), ("sku", _S),
    ),
    "category_link": _schema(
        ("org_id", _S), ("category_id", _S), ("parent_category_id", _S), ("category_code", _S),
        ("category_name", _S), ("product_id", _S), ("is_primary", T.BooleanType()),
    ),
    "case_files": _schema(
        ("case_name", _S), ("path", _S), ("kind", _S), ("content", _S), ("modified_at", _TS),
    ),
    "progress_events": _schema(("received_at", _TS), ("line", _S)),
    "return_request": _schema(
        ("org_id", _S), ("return_id", _S), ("order_id", _S), ("return_number", _S), ("return_status", _S), ("opened_at", _TS),
    ),
    "return_line": _schema(
        ("org_id", _S), ("return_id", _S), ("line_number", _I), ("order_line_number", _I), ("sku", _S),
        ("qty_returned", _I), ("reason_code", _S),
    ),
}
# A newer extract of the orders has the columns of the first one.
SCHEMAS |= {f"{name}_update": SCHEMAS[name] for name in ["order_header", "order_line"]}

# Primary keys declared by the source DDL (org_id leads every key).
PRIMARY_KEYS: dict[str, list[str]] = {
    "order_header": ["org_id", "order_id"],
    "order_line": ["org_id", "order_id", "line_number"],
    "order_status_history": ["org_id", "order_id", "seq"],
    "shipment": ["org_id", "shipment_id"],
    "shipment_event": ["org_id", "shipment_id", "event_seq"],
    "inventory_reservation": ["org_id", "reservation_id"],
    "inventory_position": ["org_id", "warehouse_id", "sku"],
}

# Columns the source DDL leaves nullable; every other column of the extracts is NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "order_header": {"contract_id", "promised_ship_by"},
    "order_line": set(),
    "order_status_history": {"from_status", "reason_code"},
    "shipment": {"tracking_number", "shipped_at"},
    "shipment_event": {"location_code", "payload_json"},
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one table; parquet by default, JSON Lines or CSV on request."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    if fmt == "json":
        return reader.json(f"{root.rstrip('/')}/{name}.json")
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{root.rstrip('/')}/{name}.csv")
    raise ValueError(f"unknown format {fmt!r}")


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a Structured Streaming file source (new files are new rows)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(root, name)
    # A file source lists a folder; a single Parquet file is matched through a one-file glob.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
