"""Order collection jobs: migrate order extracts into documents with embedded lines, look them up,
check them against the source and size them.

The order document is the header row (exact repeats once) plus ``lines``: the order's distinct
``order_line`` rows without the order key, sorted by line_number, qty_ordered, unit_price, sku,
product_id, line_status.  A document is keyed by (org_id, order_id); every plan here shuffles each
input once on that key and reuses the partitioning for the aggregates and joins that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshape.functions.bson import (
    OBJECT_ID_BYTES, array_element_overhead, bson_document_size, bson_value_size, element_size,
)
from docshape.functions.text import normalize_code
from docshape.operators import checks
from docshape.operators.modelling import child_arrays, distinct_rows, flatten_children
from docshape.session import new_run_dir
from docshape.sources.sinks import run_together, write_clustered, write_collection, write_json_record
from docshape.sources.tables import NULLABLE, PRIMARY_KEYS, SCHEMAS, read_table

ORDER_KEY = ["org_id", "order_id"]
HEADER_COLUMNS = [f.name for f in SCHEMAS["order_header"].fields]
LINE_FIELDS = ["line_number", "sku", "product_id", "qty_ordered", "unit_price", "line_status"]
LINE_ORDER = ["line_number", "qty_ordered", "unit_price", "sku", "product_id", "line_status"]
LINE_COLUMNS = ORDER_KEY + LINE_FIELDS
# Statuses of the order lifecycle, counted by default.
DEFAULT_STATUSES = ["PLACED", "ALLOCATED", "PICKING", "SHIPPED", "DELIVERED", "CANCELLED", "ON_HOLD"]
# Production order count used for projections when none is given.
DEFAULT_PRODUCTION_ORDERS = 950_000_000
# Largest document the target database accepts, in bytes.
MAX_DOCUMENT_BYTES = 16 * 1024 * 1024


# ---------------------------------------------------------------------------------------------
# Building blocks


def distinct_headers(header: DataFrame) -> DataFrame:
    return distinct_rows(header.select(*HEADER_COLUMNS))


def distinct_orders(header: DataFrame, *cols: str) -> DataFrame:
    """One row per order with only ``cols`` besides its key, for jobs that need a few header
    columns: header rows sharing an order key are re-delivered copies, so the distinct narrow rows
    are the distinct orders, and the scan reads only these columns."""
    return header.select(*ORDER_KEY, *[c for c in cols if c not in ORDER_KEY]).distinct()


def distinct_lines(line: DataFrame) -> DataFrame:
    return distinct_rows(line.select(*LINE_COLUMNS))


def order_documents(header: DataFrame, line: DataFrame) -> DataFrame:
    """One document per distinct order with its sorted, distinct lines; ``[]`` when it has none."""
    arrays = child_arrays(line.select(*LINE_COLUMNS), ORDER_KEY, "lines", LINE_FIELDS, LINE_ORDER)
    docs = distinct_headers(header).join(arrays, ORDER_KEY, "left")
    empty = F.array().cast(docs.schema["lines"].dataType)
    return docs.withColumn("lines", F.coalesce(F.col("lines"), empty))


def order_documents_from(spark: SparkSession, root: str) -> DataFrame:
    return order_documents(read_table(spark, root, "order_header"), read_table(spark, root, "order_line"))


def orphan_lines(header: DataFrame, line: DataFrame) -> DataFrame:
    """Lines whose order is not in the header extract: embedding would lose them."""
    return line.join(header.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_anti")


def order_sizes(header: DataFrame, line: DataFrame, *keep: str) -> DataFrame:
    """Exact encoded bytes of every order document, without building the documents, with the header columns ``keep``.

    A document is ``_id`` + the header columns + ``lines``; the array costs its frame plus, per
    element, a type byte, its index name and the element document.  Element documents depend only
    on their own line, so the per-order sum is a plain partial aggregate: no array is built, and a
    hot order costs one partial row per task in the shuffle.
    """
    lines = distinct_lines(line)
    line_schema = SCHEMAS["order_line"]
    elem_doc = bson_document_size(line_schema, LINE_FIELDS, with_object_id=False)
    per_order = lines.groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(elem_doc).alias("_elem_bytes"))
    docs = distinct_headers(header).join(per_order, ORDER_KEY, "left")
    n = F.coalesce(F.col("lines"), F.lit(0))
    lines_payload = array_element_overhead(n) + F.coalesce(F.col("_elem_bytes"), F.lit(0))
    size = bson_document_size(SCHEMAS["order_header"], HEADER_COLUMNS) + element_size("lines", lines_payload)
    return docs.select(*ORDER_KEY, *keep, n.cast("int").alias("lines"), size.cast("long").alias("bson_bytes"))


def order_sizes_from(spark: SparkSession, root: str) -> DataFrame:
    return order_sizes(read_table(spark, root, "order_header"), read_table(spark, root, "order_line"))


# ---------------------------------------------------------------------------------------------
# Migration


def migrate_orders(spark: SparkSession, root: str, out: str | None = None) -> dict[str, str]:
    """Whole migration: typed read, exact-copy removal, validation and nesting, then writes.

    Writes under ``out`` (a fresh folder under the shared root by default): ``orders`` (the
    collection, replaced on rerun), ``orphan_lines`` (lines whose order is absent),
    ``orphan_count`` (one JSON record) and ``duplicate_keys`` (order keys held by several distinct
    header rows).  Each write is one Spark job with an atomic commit, so rerunning after a stop
    rewrites the same collection.
    """
    out = out or new_run_dir(spark, "migrate_order_documents")
    header = read_table(spark, root, "order_header")
    line = read_table(spark, root, "order_line")
    docs = order_documents(header, line)
    orphans = orphan_lines(header, line)
    dup_keys = checks.check_unique(distinct_headers(header), ORDER_KEY)
    run_together({"orders": lambda: write_collection(docs, f"{out}/orders"),
                  "orphan_lines": lambda: write_collection(orphans, f"{out}/orphan_lines"),
                  "duplicate_keys": lambda: write_collection(dup_keys, f"{out}/duplicate_keys")})
    orphan_rows = spark.read.parquet(f"{out}/orphan_lines")
    write_json_record(orphan_rows.agg(F.count(F.lit(1)).alias("orphan_lines")), f"{out}/orphan_count")
    return {"orders": f"{out}/orders", "orphan_lines": f"{out}/orphan_lines",
            "orphan_count": f"{out}/orphan_count", "duplicate_keys": f"{out}/duplicate_keys"}


def migrate_order_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the migration and return the written collection."""
    paths = migrate_orders(spark, root, out)
    return spark.read.parquet(paths["orders"])


ORDER_DOCUMENTS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT DISTINCT * FROM order_line),
a AS (
  SELECT org_id, order_id,
         list({'line_number': line_number, 'sku': sku, 'product_id': product_id,
               'qty_ordered': qty_ordered, 'unit_price': unit_price, 'line_status': line_status}
              ORDER BY line_number, qty_ordered, unit_price, sku, product_id, line_status) AS lines
  FROM l GROUP BY org_id, order_id)
SELECT h.org_id, h.order_id, h.order_number, h.customer_id, h.contract_id, h.currency_code,
       h.order_status, h.placed_at, h.promised_ship_by, h.order_total, coalesce(a.lines, []) AS lines
FROM h LEFT JOIN a ON h.org_id = a.org_id AND h.order_id = a.order_id
"""


def flatten_order_lines(spark: SparkSession, root: str, outer: bool = True) -> DataFrame:
    """One row per embedded line with its order's key columns; ``outer`` keeps a line-less order
    as one row of nulls."""
    docs = order_documents_from(spark, root)
    return flatten_children(docs, "lines", ["org_id", "order_id", "order_number", "order_status"], outer)


FLATTENED_ORDER_LINES_SQL = """
WITH h AS (SELECT DISTINCT org_id, order_id, order_number, order_status, customer_id, contract_id,
                  currency_code, placed_at, promised_ship_by, order_total FROM order_header),
l AS (SELECT DISTINCT * FROM order_line)
SELECT h.org_id, h.order_id, h.order_number, h.order_status, l.line_number, l.sku, l.product_id,
       l.qty_ordered, l.unit_price, l.line_status
FROM h LEFT JOIN l ON h.org_id = l.org_id AND h.order_id = l.order_id
"""


def project_order_fields(spark: SparkSession, root: str) -> DataFrame:
    """Separate-collection projection of orders: coded text trimmed, status upper-cased, money kept
    decimal; one row per header row, repeats kept."""
    h = read_table(spark, root, "order_header")
    return h.select(
        "org_id", "order_id", F.trim("order_number").alias("order_number"), "customer_id",
        "contract_id", normalize_code(F.col("order_status")).alias("order_status"), "placed_at",
        F.col("order_total").cast(T.DecimalType(16, 2)).alias("order_total"))


PROJECTED_ORDER_FIELDS_SQL = """
SELECT org_id, order_id, trim(order_number) AS order_number, customer_id, contract_id,
       upper(trim(order_status)) AS order_status, placed_at, order_total
FROM order_header
"""


def check_migration_parity(spark: SparkSession, root: str) -> DataFrame:
    """Source lines (joined to existing orders) against the lines flattened back out of the
    migrated documents, as multisets."""
    header = read_table(spark, root, "order_header")
    line = read_table(spark, root, "order_line")
    target = flatten_children(order_documents(header, line), "lines", ORDER_KEY, outer=False)
    source = line.select(*LINE_COLUMNS).join(header.select(*ORDER_KEY).distinct(), ORDER_KEY, "inner")
    return checks.multiset_difference(source, target, LINE_COLUMNS)


MIGRATION_PARITY_SQL = """
WITH keys AS (SELECT DISTINCT org_id, order_id FROM order_header),
src AS (SELECT l.org_id, l.order_id, line_number, sku, product_id, qty_ordered, unit_price, line_status,
               count(*) AS s
        FROM order_line l JOIN keys k ON l.org_id = k.org_id AND l.order_id = k.order_id
        GROUP BY ALL),
tgt AS (SELECT l.org_id, l.order_id, line_number, sku, product_id, qty_ordered, unit_price, line_status,
               1 AS t
        FROM (SELECT DISTINCT * FROM order_line) l JOIN keys k ON l.org_id = k.org_id AND l.order_id = k.order_id)
SELECT CASE WHEN coalesce(s, 0) > coalesce(t, 0) THEN 'missing' ELSE 'extra' END AS side,
       coalesce(src.org_id, tgt.org_id) AS org_id, coalesce(src.order_id, tgt.order_id) AS order_id,
       coalesce(src.line_number, tgt.line_number) AS line_number, coalesce(src.sku, tgt.sku) AS sku,
       coalesce(src.product_id, tgt.product_id) AS product_id,
       coalesce(src.qty_ordered, tgt.qty_ordered) AS qty_ordered,
       coalesce(src.unit_price, tgt.unit_price) AS unit_price,
       coalesce(src.line_status, tgt.line_status) AS line_status,
       CAST(abs(coalesce(s, 0) - coalesce(t, 0)) AS BIGINT) AS n
FROM src FULL JOIN tgt ON src.org_id IS NOT DISTINCT FROM tgt.org_id
  AND src.order_id IS NOT DISTINCT FROM tgt.order_id AND src.line_number IS NOT DISTINCT FROM tgt.line_number
  AND src.sku IS NOT DISTINCT FROM tgt.sku AND src.product_id IS NOT DISTINCT FROM tgt.product_id
  AND src.qty_ordered IS NOT DISTINCT FROM tgt.qty_ordered AND src.unit_price IS NOT DISTINCT FROM tgt.unit_price
  AND src.line_status IS NOT DISTINCT FROM tgt.line_status
WHERE coalesce(s, 0) <> coalesce(t, 0)
"""


# ---------------------------------------------------------------------------------------------
# Loading with quarantine

# Extracts checked by the typed load.
EXTRACTS = ["order_header", "order_line", "order_status_history", "shipment", "shipment_event"]


def load_extracts(spark: SparkSession, root: str, out: str | None = None,
                  tables: list[str] | None = None) -> str:
    """Typed load of each extract with its NOT NULL and key rules checked.  Each table is written
    once, partitioned by ``status`` (good / bad) with the reasons of bad rows, so one pass over the
    input serves both outputs and a rerun replaces both.  Every written row has ``rows``, the input
    rows it stands for: 1 for good rows, the number of surplus copies for a row of duplicates.

    The tables are independent, so their write jobs are submitted together and share the cluster;
    each job still commits atomically on its own.
    """
    out = out or new_run_dir(spark, "load_and_quarantine_extracts")

    def load(name: str) -> None:
        df = read_table(spark, root, name)
        required = [c for c in df.columns if c not in NULLABLE[name]]
        marked = checks.quarantine_reasons(df, PRIMARY_KEYS[name], required)
        marked = marked.withColumn(
            "status", F.when(F.size("reasons") == 0, F.lit("good")).otherwise(F.lit("bad")))
        write_collection(marked, f"{out}/{name}", partition_by=["status"])

    run_together({name: (lambda n=name: load(n)) for name in tables or EXTRACTS})
    return out


def load_and_quarantine_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every extract and return rows per table and reason, read back from the quarantine."""
    out = load_extracts(spark, root, out)
    parts = []
    for name in EXTRACTS:
        # An extract without rows leaves no file to read columns from.
        written = spark.read.schema("rows bigint, reasons array<string>, status string").parquet(f"{out}/{name}")
        bad = written.filter(F.col("status") == "bad")
        parts.append(bad.select(F.lit(name).alias("table_name"), F.explode("reasons").alias("reason"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.groupBy("table_name", "reason").agg(F.sum("rows").cast("long").alias("rows"))


def _quarantine_sql(table: str, key: list[str], required: list[str]) -> str:
    cols = [f.name for f in SCHEMAS[table].fields]
    nulls = " OR ".join(f"{c} IS NULL" for c in required)
    keys = ", ".join(key)
    allc = ", ".join(cols)
    return f"""
    SELECT '{table}' AS table_name, 'null_required' AS reason, count(*) AS rows FROM {table} WHERE {nulls}
    UNION ALL
    SELECT '{table}', 'duplicate_row', sum(c - 1) FROM (SELECT count(*) AS c FROM {table} GROUP BY {allc})
    UNION ALL
    SELECT '{table}', 'key_conflict', count(*) FROM {table} t
      WHERE ({keys}) IN (SELECT ({keys}) FROM (SELECT DISTINCT * FROM {table}) GROUP BY {keys} HAVING count(*) > 1)
    """


QUARANTINE_COUNTS_SQL = "SELECT table_name, reason, CAST(rows AS BIGINT) AS rows FROM (" + " UNION ALL ".join(
    _quarantine_sql(t, PRIMARY_KEYS[t], [c.name for c in SCHEMAS[t].fields if c.name not in NULLABLE[t]])
    for t in EXTRACTS) + ") WHERE rows > 0"


# ---------------------------------------------------------------------------------------------
# Clustered write, merge


def write_clustered_orders(spark: SparkSession, root: str, out: str | None = None,
                           allow_duplicates: bool = False) -> DataFrame:
    """Check the unique index (org_id, order_number) over distinct orders, then write the
    collection range-partitioned and sorted by it.  The write is refused while duplicates exist
    unless ``allow_duplicates``; the duplicates are returned either way."""
    header = read_table(spark, root, "order_header")
    docs = order_documents(header, read_table(spark, root, "order_line"))
    # Documents are the distinct headers one to one, so the check reads the headers alone.
    keys = distinct_orders(header, "order_number")
    dups = checks.check_unique(keys, ["org_id", "order_number"])
    dups = dups.select("org_id", "order_number", F.col("n").cast("long").alias("n"))
    out = out or new_run_dir(spark, "write_clustered_orders")
    has_dups = dups.limit(1).count() > 0
    if allow_duplicates or not has_dups:
        write_clustered(docs, ["org_id", "order_number"], f"{out}/orders")
    return dups


CLUSTERED_ORDER_DUPLICATES_SQL = """
SELECT org_id, order_number, count(*) AS n
FROM (SELECT DISTINCT org_id, order_id, order_number, customer_id, contract_id, currency_code,
             order_status, placed_at, promised_ship_by, order_total FROM order_header)
GROUP BY org_id, order_number HAVING count(*) > 1
"""


def upsert_documents(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Merge a newer set of documents into a collection by key: a changed document is replaced, a
    new one added, the rest kept.  ``change`` says which (``unchanged`` when equal).  One full
    outer join on the key; documents are compared as whole structs."""
    cols = [c for c in existing.columns]
    old = existing.select(*key, F.struct(*cols).alias("_old"))
    new = incoming.select(*key, F.struct(*cols).alias("_new"))
    j = old.join(new, key, "full")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("kept"))
              .when(F.col("_old") == F.col("_new"), F.lit("unchanged"))
              .otherwise(F.lit("replaced")))
    merged = j.select(F.coalesce(F.col("_new"), F.col("_old")).alias("_doc"), change.alias("change"))
    return merged.select("_doc.*", "change")


# ---------------------------------------------------------------------------------------------
# Lookups


def find_orders_by_key(header: DataFrame, line: DataFrame, keys: DataFrame) -> DataFrame:
    """Whole documents for a batch of (org_id, order_id) keys; unknown keys give no row.  The keys
    narrow both extracts, so only the wanted orders' lines are nested.  A small batch is broadcast
    by the planner from its size; a large one is a shuffled semi-join."""
    batch = keys.select(*ORDER_KEY).distinct()
    wanted_header, wanted_line = (rows.join(batch, ORDER_KEY, "left_semi") for rows in (header, line))
    return order_documents(wanted_header, wanted_line).select(
        "org_id", "order_id", "order_number", "order_status", "order_total", "lines")


def find_orders_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Lookup of every order key found in the line extract (orphan keys find nothing)."""
    line = read_table(spark, root, "order_line")
    return find_orders_by_key(read_table(spark, root, "order_header"), line, line.select(*ORDER_KEY))


FOUND_ORDERS_BY_KEY_SQL = """
WITH docs AS (""" + ORDER_DOCUMENTS_SQL + """)
SELECT org_id, order_id, order_number, order_status, order_total, lines FROM docs
WHERE (org_id, order_id) IN (SELECT (org_id, order_id) FROM order_line)
"""


def find_order_lines(line: DataFrame, keys: DataFrame) -> DataFrame:
    """Only the lines of a batch of orders, one row per distinct line with its 1-based position in
    the document's line order.  Reads lines only, so lines of orders missing from the header are
    returned too."""
    batch = keys.select(*ORDER_KEY).distinct()
    lines = distinct_lines(line).join(batch, ORDER_KEY, "left_semi")
    w = Window.partitionBy(*ORDER_KEY).orderBy(*LINE_ORDER)
    return lines.select("org_id", "order_id", F.row_number().over(w).alias("position"),
                        "line_number", "sku", "qty_ordered", "unit_price", "line_status")


def find_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every order key present in the header or line extract."""
    header = read_table(spark, root, "order_header").select(*ORDER_KEY)
    line = read_table(spark, root, "order_line")
    return find_order_lines(line, header.unionByName(line.select(*ORDER_KEY)))


FOUND_ORDER_LINES_SQL = """
SELECT org_id, order_id,
       CAST(row_number() OVER (PARTITION BY org_id, order_id
            ORDER BY line_number, qty_ordered, unit_price, sku, product_id, line_status) AS INTEGER) AS position,
       line_number, sku, qty_ordered, unit_price, line_status
FROM (SELECT DISTINCT * FROM order_line)
"""


def find_orders_by_number(header: DataFrame, keys: DataFrame) -> DataFrame:
    """Orders matching (org_id, order_number) keys, or org_id alone where order_number is null.
    Order numbers compare without surrounding blanks, case kept."""
    h = distinct_orders(header, "order_number", "customer_id", "order_status", "placed_at")
    exact = (keys.filter(F.col("order_number").isNotNull())
             .select("org_id", F.trim("order_number").alias("_num")).distinct())
    prefix = keys.filter(F.col("order_number").isNull()).select("org_id").distinct()
    by_number = h.withColumn("_num", F.trim("order_number")).join(exact, ["org_id", "_num"], "left_semi").drop("_num")
    by_org = h.join(prefix, ["org_id"], "left_semi")
    matched = by_number.unionByName(by_org).dropDuplicates()
    return matched.select("org_id", "order_number", "order_id", "customer_id", "order_status", "placed_at")


def find_orders_by_number_job(spark: SparkSession, root: str) -> DataFrame:
    """Lookup by every business key of the header extract, given trimmed."""
    header = read_table(spark, root, "order_header")
    keys = header.select("org_id", F.trim("order_number").alias("order_number"))
    return find_orders_by_number(header, keys)


FOUND_ORDERS_BY_NUMBER_SQL = """
SELECT DISTINCT h.org_id, h.order_number, h.order_id, h.customer_id, h.order_status, h.placed_at
FROM (SELECT DISTINCT * FROM order_header) h
WHERE (h.org_id, trim(h.order_number)) IN (SELECT (org_id, trim(order_number)) FROM order_header)
"""


def count_orders_by_status(spark: SparkSession, root: str, statuses: list[str] | None = None) -> DataFrame:
    """Distinct orders per requested status (trimmed, case-insensitive); absent statuses count 0."""
    wanted = list(dict.fromkeys(statuses or DEFAULT_STATUSES))
    req = spark.createDataFrame([(s,) for s in wanted], "order_status string").select(
        "order_status", normalize_code(F.col("order_status")).alias("_norm"))
    h = read_table(spark, root, "order_header")
    counts = (h.filter(F.col("order_status").isNotNull())
              .select(normalize_code(F.col("order_status")).alias("_norm"), *ORDER_KEY)
              .groupBy("_norm").agg(F.count_distinct(F.struct(*ORDER_KEY)).alias("orders")))
    return req.join(counts, "_norm", "left").select(
        "order_status", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))


ORDERS_BY_STATUS_SQL = """
WITH req(order_status) AS (VALUES """ + ", ".join(f"('{s}')" for s in DEFAULT_STATUSES) + """)
SELECT r.order_status, CAST(count(DISTINCT (h.org_id, h.order_id)) AS BIGINT) AS orders
FROM req r LEFT JOIN order_header h ON upper(trim(h.order_status)) = upper(trim(r.order_status))
GROUP BY r.order_status
"""


def customer_order_page(spark: SparkSession, root: str, page: int = 1, size: int = 25) -> DataFrame:
    """Page ``page`` of each customer's orders, newest first, ties by order_id.  The rank filter
    is a per-customer top-k that Spark cuts before the sort of each customer's orders."""
    h = distinct_orders(read_table(spark, root, "order_header"), "customer_id", "placed_at", "order_number",
                        "order_status")
    w = Window.partitionBy("org_id", "customer_id").orderBy(F.col("placed_at").desc(), F.col("order_id").asc())
    ranked = h.withColumn("rank", F.row_number().over(w))
    lo, hi = (page - 1) * size + 1, page * size
    return ranked.filter((F.col("rank") >= lo) & (F.col("rank") <= hi)).select(
        "org_id", "customer_id", F.col("rank").cast("int").alias("rank"), "order_id", "order_number",
        "placed_at", "order_status")


CUSTOMER_ORDER_PAGE_SQL = """
SELECT org_id, customer_id, CAST(rank AS INTEGER) AS rank, order_id, order_number, placed_at, order_status
FROM (SELECT *, row_number() OVER (PARTITION BY org_id, customer_id ORDER BY placed_at DESC, order_id ASC) AS rank
      FROM (SELECT DISTINCT * FROM order_header))
WHERE rank BETWEEN 1 AND 25
"""


# ---------------------------------------------------------------------------------------------
# Checks


def check_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header total differs from the exact sum of qty_ordered * unit_price over their
    embedded lines (0 for none), rounded half up to cents."""
    header = read_table(spark, root, "order_header")
    lines = distinct_lines(read_table(spark, root, "order_line"))
    sums = lines.groupBy(*ORDER_KEY).agg(F.sum(F.col("qty_ordered") * F.col("unit_price")).alias("_sum"))
    docs = distinct_orders(header, "order_total").join(sums, ORDER_KEY, "left")
    line_sum = F.round(F.coalesce(F.col("_sum"), F.lit(0)), 2).cast(T.DecimalType(20, 2))
    out = docs.select("org_id", "order_id", "order_total", line_sum.alias("line_sum"))
    return out.filter(F.col("order_total") != F.col("line_sum")).withColumn(
        "diff", (F.col("order_total") - F.col("line_sum")).cast(T.DecimalType(20, 2)))


ORDER_TOTAL_MISMATCH_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
s AS (SELECT org_id, order_id, sum(qty_ordered * unit_price) AS s FROM (SELECT DISTINCT * FROM order_line) GROUP BY ALL),
x AS (SELECT h.org_id, h.order_id, h.order_total,
             CAST(round(coalesce(s.s, 0), 2) AS DECIMAL(20, 2)) AS line_sum
      FROM h LEFT JOIN s ON h.org_id = s.org_id AND h.order_id = s.order_id)
SELECT org_id, order_id, order_total, line_sum, CAST(order_total - line_sum AS DECIMAL(20, 2)) AS diff
FROM x WHERE order_total <> line_sum
"""


def deduplicate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with their number of copies and whether another distinct line shares
    (org_id, order_id, line_number)."""
    line = read_table(spark, root, "order_line").select(*LINE_COLUMNS)
    return checks.copies_and_conflicts(line, PRIMARY_KEYS["order_line"])


DEDUPLICATED_LINES_SQL = """
SELECT *, count(*) OVER (PARTITION BY org_id, order_id, line_number) > 1 AS conflict
FROM (SELECT org_id, order_id, line_number, sku, product_id, qty_ordered, unit_price, line_status,
             count(*) AS copies FROM order_line GROUP BY ALL)
"""

# Declared keys checked for uniqueness: (table, key name, key columns).
DECLARED_KEYS = [
    ("order_header", "primary", ["org_id", "order_id"]),
    ("order_header", "order_number", ["org_id", "order_number"]),
    ("order_line", "primary", ["org_id", "order_id", "line_number"]),
    ("order_status_history", "primary", ["org_id", "order_id", "seq"]),
    ("shipment_event", "primary", ["org_id", "shipment_id", "event_seq"]),
]


def check_unique_keys(spark: SparkSession, root: str, distinct_rows: bool = False) -> DataFrame:
    """Key values that would break each declared key, with ``n`` the rows holding them."""
    parts = []
    for table, key_name, cols in DECLARED_KEYS:
        df = read_table(spark, root, table)
        v = checks.check_unique(df, cols, distinct_rows)
        parts.append(v.select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                              F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                              F.col("n").cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIQUE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_name, concat_ws('|', {', '.join(c + '::VARCHAR' for c in cols)}) AS key_value, "
    f"count(*) AS n FROM {t} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, k, cols in DECLARED_KEYS)

# Child -> parent relations checked for orphans: (child, parent, key columns in the child, parent id column).
RELATIONS = [
    ("order_line", "order_header", ["org_id", "order_id"]),
    ("order_status_history", "order_header", ["org_id", "order_id"]),
    ("shipment", "order_header", ["org_id", "order_id"]),
    ("inventory_reservation", "order_header", ["org_id", "order_id"]),
    ("shipment_event", "shipment", ["org_id", "shipment_id"]),
]


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per relation, each orphan parent key with the number of child rows carrying it."""
    parts = []
    for child, parent, cols in RELATIONS:
        c = read_table(spark, root, child)
        p = read_table(spark, root, parent)
        o = checks.check_foreign_key(c, p, cols)
        parts.append(o.select(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
                              "org_id", F.col(cols[1]).alias("parent_id"), F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{p}' AS parent_table, org_id, {k[1]} AS parent_id, count(*) AS rows "
    f"FROM {c} x WHERE org_id IS NOT NULL AND {k[1]} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.org_id = x.org_id AND y.{k[1]} = x.{k[1]}) GROUP BY org_id, {k[1]}"
    for c, p, k in RELATIONS)

# Character lengths declared by the source DDL.
ID_LENGTH = 36
COLUMN_LENGTHS = {
    "order_number": 30, "order_status": 30, "to_status": 30, "shipment_status": 30, "sku": 48,
    "event_type": 40, "line_status": 20, "currency_code": 3, "carrier_code": 20,
    "tracking_number": 64, "location_code": 40, "changed_by": 100, "reason_code": 40,
}
ID_COLUMNS = {"org_id", "order_id", "customer_id", "contract_id", "product_id", "shipment_id", "warehouse_id"}


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """The (column, rule, violated) triples of a table's DDL: NOT NULL, character length and
    decimal precision."""
    rules = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name)
        if f.name not in NULLABLE.get(table, set()):
            rules.append((f.name, "not_null", c.isNull()))
        limit = ID_LENGTH if f.name in ID_COLUMNS else COLUMN_LENGTHS.get(f.name)
        if limit is not None:
            rules.append((f.name, "length", F.char_length(c) > limit))
        if isinstance(f.dataType, T.DecimalType):
            p, s = f.dataType.precision, f.dataType.scale
            rules.append((f.name, "decimal_range", c.isNotNull() & c.try_cast(T.DecimalType(p, s)).isNull()))
    return rules


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each column rule, one aggregate pass per extract."""
    parts = [checks.column_rule_violations(read_table(spark, root, t), t, column_rules(t)) for t in EXTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_rules_sql() -> str:
    parts = []
    for t in EXTRACTS:
        for f in SCHEMAS[t].fields:
            if f.name not in NULLABLE.get(t, set()):
                parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, 'not_null' AS rule, "
                             f"count(*) FILTER (WHERE {f.name} IS NULL) AS rows FROM {t}")
            limit = ID_LENGTH if f.name in ID_COLUMNS else COLUMN_LENGTHS.get(f.name)
            if limit is not None:
                parts.append(f"SELECT '{t}', '{f.name}', 'length', count(*) FILTER (WHERE length({f.name}) > {limit}) FROM {t}")
    return "SELECT table_name, column_name, rule, CAST(rows AS BIGINT) AS rows FROM (" + " UNION ALL ".join(parts) + ") WHERE rows > 0"


COLUMN_RULE_VIOLATIONS_SQL = _column_rules_sql()

# Parent -> child pairs measured for embedding: (parent, child, key columns).
EMBEDDING_PAIRS = [
    ("order_header", "order_line", ["org_id", "order_id"]),
    ("order_header", "order_status_history", ["org_id", "order_id"]),
    ("order_header", "shipment", ["org_id", "order_id"]),
    ("shipment", "shipment_event", ["org_id", "shipment_id"]),
]


def embedded_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Children per parent for each embedding pair, with the ``parent:child`` label; a parent
    table without rows raises an error instead of giving a row."""
    parts = []
    for parent, child, key in EMBEDDING_PAIRS:
        pc = read_table(spark, root, parent).agg(F.count_distinct(F.struct(*key)).alias("parent_count"))
        cc = read_table(spark, root, child).agg(F.count(F.lit(1)).alias("child_count"))
        row = pc.crossJoin(cc)  # two one-row aggregates
        parts.append(row.select(
            F.lit(parent).alias("parent_table"), F.lit(child).alias("child_table"),
            F.col("parent_count").cast("long"), F.col("child_count").cast("long"),
            F.when(F.col("parent_count") <= 0, F.raise_error(F.lit(f"{parent} has no rows")).cast("double"))
            .otherwise(F.col("child_count") / F.col("parent_count")).alias("avg_cardinality"),
            F.concat_ws(":", F.col("parent_count").cast("string"), F.col("child_count").cast("string")).alias("ratio_label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def child_count_profile(spark: SparkSession, root: str, large: int = 1000, accuracy: int = 1000) -> DataFrame:
    """How many children each parent holds, per embedding pair: parents, children, approximate
    median and 99th percentile, the maximum and the parents holding more than ``large`` children,
    which are the arrays to cap (embed only the newest) or keep as a separate collection.

    Children are counted per parent with a partial aggregate and joined to the distinct parent
    keys (a parent without children counts 0, children without a parent are not counted); the
    quantiles are mergeable sketches, so no parent's children are ever gathered in one place.
    """
    parts = []
    for parent, child, key in EMBEDDING_PAIRS:
        counts = read_table(spark, root, child).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parents = read_table(spark, root, parent).select(*key).distinct()
        per = parents.join(counts, key, "left").select(F.coalesce(F.col("n"), F.lit(0)).alias("n"))
        q = F.percentile_approx("n", [0.5, 0.99], accuracy)
        parts.append(per.agg(
            F.count(F.lit(1)).cast("long").alias("parents"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("children"),
            q.alias("_q"), F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_children"),
            F.count_if(F.col("n") > large).cast("long").alias("parents_over_limit")).select(
            F.lit(parent).alias("parent_table"), F.lit(child).alias("child_table"), "parents", "children",
            F.col("_q")[0].cast("long").alias("p50_children"), F.col("_q")[1].cast("long").alias("p99_children"),
            "max_children", "parents_over_limit"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EMBEDDED_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS parent_table, '{c}' AS child_table, pc AS parent_count, cc AS child_count, "
    f"cc / pc AS avg_cardinality, pc::VARCHAR || ':' || cc::VARCHAR AS ratio_label FROM "
    f"(SELECT count(DISTINCT ({', '.join(k)})) AS pc FROM {p}), (SELECT count(*) AS cc FROM {c})"
    for p, c, k in EMBEDDING_PAIRS)


# ---------------------------------------------------------------------------------------------
# Sizing


def document_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Exact encoded bytes and line count of every order document."""
    return order_sizes_from(spark, root)


# Keys by which the order collection could be spread over servers.
SHARD_KEYS = [["org_id"], ["org_id", "customer_id"], ["org_id", "order_status"], ["org_id", "placed_at"],
              ["org_id", "order_number"], ["order_id"]]
# Bytes of one key value from which it is too large for a chunk; it can't be split further.
CHUNK_BYTES = 128 * 1024 * 1024


def compare_shard_keys(spark: SparkSession, root: str, keys: list[list[str]] | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For each candidate key, its number of values and how much data the largest one holds.

    All keys are grouped in one pass over the documents' sizes (grouping sets), and only each key's totals go on.
    """
    keys = keys or SHARD_KEYS
    columns = sorted({c for key in keys for c in key})
    sizes = order_sizes(read_table(spark, root, "order_header"), read_table(spark, root, "order_line"),
                        *[c for c in columns if c not in ORDER_KEY])
    # A grouping id has a bit for each column left out, the first column's highest.
    ids = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in key) for key in keys]
    values = sizes.groupingSets([[F.col(c) for c in key] for key in keys], *columns).agg(
        F.grouping_id().alias("key"), F.count("*").alias("documents"), F.sum("bson_bytes").alias("bytes"))
    found = values.groupBy("key").agg(
        F.count("*").alias("key_values"), F.max(F.struct("bytes", "documents")).alias("largest"),
        F.sum("bytes").alias("bytes"), F.count_if(F.col("bytes") > chunk_bytes).alias("oversized_values"))
    names = spark.createDataFrame([(i, ", ".join(key)) for i, key in zip(ids, keys)], "key long, key_fields string")

    def counted(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    return names.join(found, "key", "left").select(
        "key_fields", counted("key_values").alias("key_values"), counted("largest.documents").alias("largest_documents"),
        counted("largest.bytes").alias("largest_bytes"), (F.col("largest.bytes") / F.col("bytes")).alias("largest_share"),
        counted("oversized_values").alias("oversized_values"))


# Per-element bytes of the order document in the published layout, as SQL over a header row h
# and the per-order line aggregates (n lines, e element-document bytes).
_STR = "CASE WHEN {c} IS NULL THEN 0 ELSE 5 + strlen({c}) END"


def _sql_elem(name: str, payload: str) -> str:
    return f"(2 + {len(name)} + {payload})"


def _order_size_sql() -> str:
    fixed = {"placed_at": 8, "promised_ship_by": 8, "order_total": 16}
    header = []
    for c in HEADER_COLUMNS:
        payload = f"CASE WHEN h.{c} IS NULL THEN 0 ELSE {fixed[c]} END" if c in fixed else _STR.format(c=f"h.{c}")
        header.append(_sql_elem(c, payload))
    line_fixed = {"line_number": 4, "qty_ordered": 4, "unit_price": 16}
    line = ["5"]
    for c in LINE_FIELDS:
        payload = f"CASE WHEN {c} IS NULL THEN 0 ELSE {line_fixed[c]} END" if c in line_fixed else _STR.format(c=c)
        line.append(_sql_elem(c, payload))
    digits = "(least(n, 10) + " + " + ".join(
        f"greatest(least(n - {10 ** (d - 1)}, {9 * 10 ** (d - 1)}), 0) * {d}" for d in range(2, 8)) + ")"
    return f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT org_id, order_id, count(*) AS n, sum({' + '.join(line)}) AS e
      FROM (SELECT DISTINCT * FROM order_line) GROUP BY org_id, order_id),
j AS (SELECT h.*, coalesce(l.n, 0) AS n, coalesce(l.e, 0) AS e
      FROM h LEFT JOIN l ON h.org_id = l.org_id AND h.order_id = l.order_id)
SELECT org_id, order_id, CAST(n AS INTEGER) AS lines,
       CAST(5 + 17 + {' + '.join(header).replace('h.', '')} + (2 + 5 + 5 + 2 * n + {digits} + e) AS BIGINT) AS bson_bytes
FROM j h
"""


DOCUMENT_SIZES_SQL = _order_size_sql()

SHARD_KEYS_SQL = f"""
WITH s AS ({DOCUMENT_SIZES_SQL}), h AS (SELECT DISTINCT * FROM order_header),
d AS (SELECT h.*, s.bson_bytes FROM h JOIN s USING (org_id, order_id)),
""" + ",\n".join(f"""k{i} AS (SELECT '{", ".join(key)}' AS key_fields, count(*) AS n, sum(b) AS bytes
  FROM (SELECT count(*) AS n, sum(bson_bytes) AS b FROM d GROUP BY {", ".join(key)}))""" for i, key in enumerate(SHARD_KEYS)) + ",\n" + ",\n".join(
    f"""m{i} AS (SELECT count(*) AS n, sum(bson_bytes) AS b FROM d GROUP BY {", ".join(key)})""" for i, key in enumerate(SHARD_KEYS)) + "\n" + "\nUNION ALL\n".join(
    f"""(SELECT k.key_fields, k.n AS key_values, m.n AS largest_documents, CAST(m.b AS BIGINT) AS largest_bytes, m.b / k.bytes AS largest_share,
  (SELECT count(*) FROM m{i} WHERE b > {CHUNK_BYTES}) AS oversized_values FROM k{i} k, m{i} m ORDER BY m.b DESC, m.n DESC LIMIT 1)""" for i in range(len(SHARD_KEYS)))


def collection_size_summary(sizes: DataFrame, production: float) -> DataFrame:
    """One row: count, total, truncated average, min, max and the production projection; with no
    documents all sizes are 0 and ``warning`` says so."""
    agg = sizes.agg(F.count(F.lit(1)).alias("count"),
                    F.coalesce(F.sum("bson_bytes"), F.lit(0)).cast("long").alias("size"),
                    F.min("bson_bytes").alias("min_size"), F.max("bson_bytes").alias("max_size"))
    empty = F.col("count") == 0
    return agg.select(
        F.col("count").cast("long"), "size",
        F.when(empty, F.lit(0)).otherwise(F.floor(F.col("size") / F.col("count"))).cast("long").alias("avgObjSize"),
        F.coalesce(F.col("min_size"), F.lit(0)).cast("long").alias("min_size"),
        F.coalesce(F.col("max_size"), F.lit(0)).cast("long").alias("max_size"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("size") / F.col("count") * F.lit(float(production))).alias("dataSizeProduction"),
        F.when(empty, F.lit("no documents; cannot scale")).otherwise(F.lit(None).cast("string")).alias("warning"))


def size_order_collection(spark: SparkSession, root: str, production: float = DEFAULT_PRODUCTION_ORDERS,
                          out: str | None = None) -> DataFrame:
    """Whole sizing job over the full tables: encoded size of every order document, collection
    statistics and the projection to ``production`` orders, written as one JSON record."""
    report = collection_size_summary(order_sizes_from(spark, root), production)
    out = out or new_run_dir(spark, "size_order_collection")
    write_json_record(report, f"{out}/report")
    return spark.read.schema(report.schema).json(f"{out}/report")


ORDER_COLLECTION_SIZE_SQL = f"""
WITH s AS ({DOCUMENT_SIZES_SQL})
SELECT CAST(count(*) AS BIGINT) AS count, CAST(coalesce(sum(bson_bytes), 0) AS BIGINT) AS size,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE floor(sum(bson_bytes) / count(*)) END AS BIGINT) AS avgObjSize,
       CAST(coalesce(min(bson_bytes), 0) AS BIGINT) AS min_size, CAST(coalesce(max(bson_bytes), 0) AS BIGINT) AS max_size,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(bson_bytes) / count(*) * {DEFAULT_PRODUCTION_ORDERS}.0 END AS dataSizeProduction,
       CASE WHEN count(*) = 0 THEN 'no documents; cannot scale' END AS warning
FROM s
"""

# Indexes declared on the order collection: (name, fields); ``lines.sku`` makes an index multikey.
ORDER_INDEXES = [
    ("_id_", ["_id"]),
    ("org_id_1_order_number_1", ["org_id", "order_number"]),
    ("org_id_1_customer_id_1_placed_at_1", ["org_id", "customer_id", "placed_at"]),
    ("org_id_1_order_status_1_placed_at_1", ["org_id", "order_status", "placed_at"]),
    ("org_id_1_lines.sku_1", ["org_id", "lines.sku"]),
]


def _key_bytes(cols: list[str], schema: T.StructType) -> Column:
    by_name = {f.name: f.dataType for f in schema.fields}
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + bson_value_size(F.col(c), by_name[c])
    return total


def index_stats(spark: SparkSession, root: str) -> DataFrame:
    """Entries, distinct keys and key bytes of each declared index of the order collection.

    Scalar indexes have one entry per document; the multikey index one per distinct (document,
    sku), with a line-less document giving one null entry.  Computed from the flat extracts, so no
    document array is built.
    """
    header = read_table(spark, root, "order_header")
    docs = distinct_orders(header, "order_number", "customer_id", "order_status", "placed_at")
    schema = SCHEMAS["order_header"]
    scalar = ORDER_INDEXES[1:4]
    # One aggregate over the documents serves _id_ and every scalar index; ``inline`` unpivots it.
    agg = docs.agg(F.count(F.lit(1)).cast("long").alias("entries"), *[
        F.count_distinct(F.struct(*cols)).cast("long").alias(f"d{i}") for i, (_, cols) in enumerate(scalar)], *[
        F.coalesce(F.sum(_key_bytes(cols, schema)), F.lit(0)).cast("long").alias(f"b{i}")
        for i, (_, cols) in enumerate(scalar)])
    rows = F.array(
        F.struct(F.lit("_id_").alias("index_name"), F.col("entries").alias("entries"),
                 F.col("entries").alias("distinct_keys"),
                 (F.col("entries") * OBJECT_ID_BYTES).cast("long").alias("key_bytes")),
        *[F.struct(F.lit(name).alias("index_name"), F.col("entries").alias("entries"),
                   F.col(f"d{i}").alias("distinct_keys"), F.col(f"b{i}").alias("key_bytes"))
          for i, (name, _) in enumerate(scalar)])
    parts = [agg.select(F.inline(rows))]
    lines = distinct_lines(read_table(spark, root, "order_line"))
    doc_keys = docs.select(*ORDER_KEY).distinct()
    skus = lines.select(*ORDER_KEY, "sku").distinct().join(doc_keys, ORDER_KEY, "left_semi")
    lineless = doc_keys.join(lines.select(*ORDER_KEY), ORDER_KEY, "left_anti").withColumn(
        "sku", F.lit(None).cast("string"))
    entries = skus.unionByName(lineless)
    multikey = entries.agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.count_distinct(F.struct("org_id", "sku")).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(bson_value_size(F.col("org_id"), T.StringType()) + bson_value_size(F.col("sku"), T.StringType())),
                   F.lit(0)).cast("long").alias("key_bytes"))
    parts.append(multikey.select(F.lit(ORDER_INDEXES[4][0]).alias("index_name"), "entries", "distinct_keys", "key_bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sb(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 0 ELSE 5 + strlen({c}) END"


INDEX_STATS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT DISTINCT * FROM order_line),
k AS (SELECT DISTINCT org_id, order_id FROM h),
e AS (SELECT DISTINCT l.org_id, l.order_id, l.sku FROM l JOIN k ON l.org_id = k.org_id AND l.order_id = k.order_id
      UNION ALL
      SELECT org_id, order_id, NULL FROM k WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.org_id = k.org_id AND l.order_id = k.order_id))
SELECT '_id_' AS index_name, CAST(count(*) AS BIGINT) AS entries, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(12 * count(*) AS BIGINT) AS key_bytes FROM h
UNION ALL
SELECT 'org_id_1_order_number_1', count(*), count(DISTINCT (org_id, order_number)),
       sum({_sb('org_id')} + {_sb('order_number')}) FROM h
UNION ALL
SELECT 'org_id_1_customer_id_1_placed_at_1', count(*), count(DISTINCT (org_id, customer_id, placed_at)),
       sum({_sb('org_id')} + {_sb('customer_id')} + CASE WHEN placed_at IS NULL THEN 0 ELSE 8 END) FROM h
UNION ALL
SELECT 'org_id_1_order_status_1_placed_at_1', count(*), count(DISTINCT (org_id, order_status, placed_at)),
       sum({_sb('org_id')} + {_sb('order_status')} + CASE WHEN placed_at IS NULL THEN 0 ELSE 8 END) FROM h
UNION ALL
SELECT 'org_id_1_lines.sku_1', count(*), count(DISTINCT (org_id, sku)), sum({_sb('org_id')} + {_sb('sku')}) FROM e
"""


def document_size_profile(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per tenant: exact document count and maximum, approximate median and 99th percentile.
    ``percentile_approx`` is a mergeable sketch, so a tenant holding a large share of the orders is
    aggregated map-side like any other; its rank error is at most 1/accuracy of the tenant's count
    (0.1% by default, ten times inside a 1% bound, with sketches a tenth the size of 0.01%)."""
    sizes = order_sizes_from(spark, root)
    q = F.percentile_approx("bson_bytes", [0.5, 0.99], accuracy)
    return sizes.groupBy("org_id").agg(
        F.count(F.lit(1)).cast("long").alias("documents"), q.alias("_q"),
        F.max("bson_bytes").cast("long").alias("max_bytes")).select(
        "org_id", "documents", F.col("_q")[0].cast("long").alias("p50_bytes"),
        F.col("_q")[1].cast("long").alias("p99_bytes"), "max_bytes")


def largest_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest documents per tenant.  ``row_number() <= k`` is planned as a partial
    per-tenant limit before the shuffle, so a hot tenant sends only ``k`` rows per task."""
    sizes = order_sizes_from(spark, root)
    w = Window.partitionBy("org_id").orderBy(F.col("bson_bytes").desc(), F.col("order_id").asc())
    top = sizes.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("org_id", F.col("rank").cast("int"), "order_id", "lines", "bson_bytes",
                      (F.col("bson_bytes") > MAX_DOCUMENT_BYTES).alias("over_limit"))


LARGEST_ORDERS_SQL = f"""
SELECT org_id, CAST(rank AS INTEGER) AS rank, order_id, lines, bson_bytes, bson_bytes > {MAX_DOCUMENT_BYTES} AS over_limit
FROM (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY bson_bytes DESC, order_id ASC) AS rank
      FROM ({DOCUMENT_SIZES_SQL}))
WHERE rank <= 10
"""


def in_key_sample(key: list[str], fraction: float, seed: int) -> Column:
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53)) < F.lit(float(fraction))


def key_sample(df: DataFrame, key: list[str], fraction: float, seed: int) -> DataFrame:
    """Rows whose key hashes below ``fraction``: the decision depends on the key alone, so a parent
    and all of its children are kept or dropped together, on any partitioning."""
    return df.filter(in_key_sample(key, fraction, seed))


def estimated_size(header: DataFrame, line: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Documents in a key-hash sample of orders, and the whole collection's size estimated from them.

    Bytes per header row and per line row hardly vary, while the number of sampled orders and the lines of a large
    order do.  So the sample gives the bytes per row, and exact row counts, read from the keys without a shuffle, give
    the totals.
    """
    sizes = order_sizes(key_sample(header, ORDER_KEY, fraction, seed), key_sample(line, ORDER_KEY, fraction, seed),
                        *[c for c in HEADER_COLUMNS if c not in ORDER_KEY])
    alone = bson_document_size(SCHEMAS["order_header"], HEADER_COLUMNS) + element_size("lines", F.lit(5))
    found = sizes.agg(F.count(F.lit(1)).alias("sampled_documents"), F.sum(alone).alias("header_bytes"),
                      F.sum(F.col("bson_bytes") - alone).alias("line_bytes"))
    for name, rows in [("header", header), ("line", line)]:
        sampled = F.count_if(in_key_sample(ORDER_KEY, fraction, seed))
        found = found.crossJoin(rows.agg(  # one-row aggregates
            F.when(sampled > 0, F.count(F.lit(1)) / sampled).otherwise(0.0).alias(f"{name}_factor")))
    size = F.col("header_bytes") * F.col("header_factor") + F.col("line_bytes") * F.col("line_factor")
    return found.select("sampled_documents", F.coalesce(size, F.lit(0.0)).alias("est_size"))


def sampled_collection_size(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Estimate the order collection's total size from a sample of orders with all their lines.  Both extracts are
    filtered by the same key hash before any shuffle, so what is shuffled scales with the sample."""
    return estimated_size(read_table(spark, root, "order_header"), read_table(spark, root, "order_line"), fraction, seed)


# Candidate indexes whose distinct keys are estimated: (label, table, fields).
INDEX_CANDIDATES = [
    ("org_id, order_number", "order_header", ["org_id", "order_number"]),
    ("org_id, customer_id", "order_header", ["org_id", "customer_id"]),
    ("org_id, order_status", "order_header", ["org_id", "order_status"]),
    ("org_id, sku", "order_line", ["org_id", "sku"]),
    ("org_id, sku, line_status", "order_line", ["org_id", "sku", "line_status"]),
]


def approx_index_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct key tuples per candidate index, one aggregate pass per
    table.  Sketches merge map-side, so memory per task is fixed whatever the data size.

    ``rsd`` 0.02 gives 4096 registers, a standard error of 1.6%, so the estimate is within 5% of
    the true count with well over 95% confidence; a smaller ``rsd`` quadruples the registers per
    halving and slows every row's update.

    Each table's candidates are aggregated together and unpivoted with ``inline`` afterwards; a
    separate select per candidate would let column pruning split the aggregate into one scan each.
    """
    parts = []
    for table in ["order_header", "order_line"]:
        cands = [(lbl, cols) for lbl, t, cols in INDEX_CANDIDATES if t == table]
        df = read_table(spark, root, table)
        agg = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), *[
            F.approx_count_distinct(F.struct(*cols), rsd).cast("long").alias(f"a{i}")
            for i, (_, cols) in enumerate(cands)])
        rows = F.array(*[F.struct(F.lit(lbl).alias("index_fields"), F.col("rows").alias("rows"),
                                  F.col(f"a{i}").alias("approx_distinct"))
                         for i, (lbl, _) in enumerate(cands)])
        parts.append(agg.select(F.inline(rows)))
    return parts[0].unionByName(parts[1])
