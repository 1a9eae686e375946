"""Fulfillment access paths as batch jobs: the order view, inventory, contract pricing, the audit
export, promotions, the category tree, returns, shipments with their newest events, and the
collections of the fulfillment document model with their sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshape.functions.bson import array_element_overhead, bson_document_size, element_size
from docshape.functions.text import normalize_code
from docshape.operators.modelling import (
    Collection, Embedded, apply_model, distinct_rows, embed_latest,
)
from docshape.plans.orders import (
    DOCUMENT_SIZES_SQL, LINE_FIELDS, MAX_DOCUMENT_BYTES, ORDER_DOCUMENTS_SQL, ORDER_KEY, collection_size_summary,
    distinct_lines, distinct_orders, order_documents, order_sizes_from,
)
from docshape.session import new_run_dir
from docshape.sources.sinks import files_bytes, run_together, write_collection
from docshape.sources.tables import SCHEMAS, read_table

SHIPMENT_KEY = ["org_id", "shipment_id"]
EVENT_FIELDS = ["event_seq", "event_type", "event_at", "location_code", "payload_json"]
# Newest carrier event first; ties by time, then content.
def newest_event_first() -> list[Column]:
    return [F.col("event_seq").desc(), F.col("event_at").desc(), F.col("event_type").asc_nulls_first(),
            F.col("location_code").asc_nulls_first(), F.col("payload_json").asc_nulls_first()]


# ---------------------------------------------------------------------------------------------
# Status trail


def current_status(history: DataFrame) -> DataFrame:
    """Current status per order from the append-only trail: the distinct row with the highest seq
    (ties: latest changed_at, then greatest to_status), the number of distinct transitions and of
    rows that arrived late (changed_at earlier than some row with a lower seq).

    The trail is shuffled once on the order key; the late-row window and the aggregate run on that
    partitioning.  ``max_by`` keeps one row per order, so no order's trail is ever collected.
    """
    h = distinct_rows(history)
    earlier = Window.partitionBy(*ORDER_KEY).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    h = h.withColumn("_late", F.col("changed_at") < F.max("changed_at").over(earlier))
    best = F.max_by(F.struct("to_status", "changed_at"), F.struct("seq", "changed_at", "to_status"))
    agg = h.groupBy(*ORDER_KEY).agg(best.alias("_b"), F.count(F.lit(1)).alias("transitions"),
                                    F.count_if(F.col("_late")).alias("out_of_order"))
    return agg.select(*ORDER_KEY, normalize_code(F.col("_b.to_status")).alias("current_status"),
                      F.col("_b.changed_at").alias("since"), F.col("transitions").cast("long"),
                      F.col("out_of_order").cast("long"))


def current_order_status(spark: SparkSession, root: str) -> DataFrame:
    return current_status(read_table(spark, root, "order_status_history"))


CURRENT_ORDER_STATUS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_status_history),
w AS (SELECT *, changed_at < max(changed_at) OVER (PARTITION BY org_id, order_id ORDER BY seq
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late,
             row_number() OVER (PARTITION BY org_id, order_id ORDER BY seq DESC, changed_at DESC, to_status DESC) AS rn
      FROM h)
SELECT org_id, order_id, upper(trim(max(CASE WHEN rn = 1 THEN to_status END))) AS current_status,
       max(CASE WHEN rn = 1 THEN changed_at END) AS since, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS out_of_order
FROM w GROUP BY org_id, order_id
"""


# ---------------------------------------------------------------------------------------------
# Hot paths


def order_view(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its lines, current status (from the trail, else the header's, trimmed and
    upper-cased) and the sorted ids of its shipments not yet shipped.  Every child is aggregated on
    the order key before the joins, which then line up on one partitioning."""
    header = read_table(spark, root, "order_header")
    docs = order_documents(header, read_table(spark, root, "order_line"))
    status = current_status(read_table(spark, root, "order_status_history")).select(
        *ORDER_KEY, F.col("current_status").alias("_trail_status"))
    open_ships = (read_table(spark, root, "shipment").filter(F.col("shipped_at").isNull())
                  .groupBy(*ORDER_KEY).agg(F.array_sort(F.collect_set("shipment_id")).alias("open_shipments")))
    v = docs.join(status, ORDER_KEY, "left").join(open_ships, ORDER_KEY, "left")
    return v.select(
        "org_id", "order_id", "order_number",
        F.coalesce(F.col("_trail_status"), normalize_code(F.col("order_status"))).alias("current_status"),
        F.size("lines").cast("int").alias("line_count"),
        F.coalesce(F.col("open_shipments"), F.array().cast("array<string>")).alias("open_shipments"),
        "lines")


ORDER_VIEW_SQL = """
WITH d AS (""" + ORDER_DOCUMENTS_SQL + """),
st AS (""" + CURRENT_ORDER_STATUS_SQL + """),
os AS (SELECT org_id, order_id, list_sort(list(DISTINCT shipment_id)) AS open_shipments
       FROM shipment WHERE shipped_at IS NULL GROUP BY org_id, order_id)
SELECT d.org_id, d.order_id, d.order_number, coalesce(st.current_status, upper(trim(d.order_status))) AS current_status,
       CAST(len(d.lines) AS INTEGER) AS line_count, coalesce(os.open_shipments, []) AS open_shipments, d.lines
FROM d LEFT JOIN st ON d.org_id = st.org_id AND d.order_id = st.order_id
LEFT JOIN os ON d.org_id = os.org_id AND d.order_id = os.order_id
"""


def inventory_view(spark: SparkSession, root: str) -> DataFrame:
    """On-hand, stored reserved and open (unreleased) reservations per position, and what is
    available: on hand minus the larger of the stored and the open reserved quantity."""
    key = ["org_id", "warehouse_id", "sku"]
    pos = read_table(spark, root, "inventory_position")
    res = (read_table(spark, root, "inventory_reservation").filter(F.col("released_at").isNull())
           .groupBy(*key).agg(F.sum("qty_reserved").alias("open_reserved"),
                              F.count(F.lit(1)).alias("open_reservations")))
    v = pos.join(res, key, "left")
    open_reserved = F.coalesce(F.col("open_reserved"), F.lit(0)).cast("long")
    return v.select(*key, "on_hand_qty", "reserved_qty", open_reserved.alias("open_reserved"),
                    F.coalesce(F.col("open_reservations"), F.lit(0)).cast("long").alias("open_reservations"),
                    (F.col("on_hand_qty").cast("long")
                     - F.greatest(F.col("reserved_qty").cast("long"), open_reserved)).alias("available"))


INVENTORY_VIEW_SQL = """
WITH r AS (SELECT org_id, warehouse_id, sku, sum(qty_reserved) AS s, count(*) AS c
           FROM inventory_reservation WHERE released_at IS NULL GROUP BY ALL)
SELECT p.org_id, p.warehouse_id, p.sku, p.on_hand_qty, p.reserved_qty,
       CAST(coalesce(r.s, 0) AS BIGINT) AS open_reserved, CAST(coalesce(r.c, 0) AS BIGINT) AS open_reservations,
       CAST(p.on_hand_qty - greatest(p.reserved_qty, coalesce(r.s, 0)) AS BIGINT) AS available
FROM inventory_position p LEFT JOIN r ON p.org_id = r.org_id AND p.warehouse_id = r.warehouse_id AND p.sku = r.sku
"""


def resolve_contract_price(spark: SparkSession, root: str) -> DataFrame:
    """Contract price in force for each distinct line of an existing order: the order's contract
    valid on the order date, the largest quantity tier not above the line quantity (ties: lowest
    price).  An as-of join: equi-join on tenant, contract and SKU with the date and tier as range
    conditions, then ``max_by`` per line.  The aggregate groups on the join keys plus the line, so
    it reuses the join's partitioning; lines without a contract skip the join entirely."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("placed_at") / 86400).cast("int"))
    header = distinct_orders(read_table(spark, root, "order_header"), "contract_id", "placed_at").select(
        *ORDER_KEY, "contract_id", utc_day.alias("_day"))
    lines = distinct_lines(read_table(spark, root, "order_line")).join(header, ORDER_KEY, "inner")
    prices = read_table(spark, root, "contract_price").select(
        "org_id", "contract_id", "sku", "valid_from", "valid_to",
        F.col("unit_price").alias("_price"), F.col("min_qty").alias("_tier"))
    with_contract = lines.filter(F.col("contract_id").isNotNull())
    cond = [with_contract.org_id == prices.org_id, with_contract.contract_id == prices.contract_id,
            with_contract.sku == prices.sku, prices.valid_from <= with_contract._day,
            prices.valid_to.isNull() | (with_contract._day <= prices.valid_to),
            prices._tier <= with_contract.qty_ordered]
    cand = with_contract.join(prices, cond, "left").select(with_contract["*"], "_price", "_tier")
    group = ["org_id", "contract_id", "sku", "order_id", "line_number", "product_id", "qty_ordered",
             "unit_price", "line_status", "_day"]
    best = cand.groupBy(*group).agg(
        F.max_by(F.struct("_price", "_tier"), F.struct("_tier", -F.col("_price"))).alias("_b"))
    best = best.select(*group, F.col("_b._price").alias("contract_unit_price"), F.col("_b._tier").alias("min_qty"))
    no_contract = lines.filter(F.col("contract_id").isNull()).select(
        *group, F.lit(None).cast(T.DecimalType(14, 4)).alias("contract_unit_price"),
        F.lit(None).cast("int").alias("min_qty"))
    out = best.unionByName(no_contract)
    return out.select("org_id", "order_id", "line_number", "sku", "qty_ordered", "contract_unit_price",
                      "min_qty", F.when(F.col("contract_unit_price").isNull(), F.lit(None).cast("boolean"))
                      .otherwise(F.col("contract_unit_price") == F.col("unit_price")).alias("price_matches"))


RESOLVED_CONTRACT_PRICE_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT l.*, h.contract_id, CAST(h.placed_at AS DATE) AS day
      FROM (SELECT DISTINCT * FROM order_line) l JOIN h ON l.org_id = h.org_id AND l.order_id = h.order_id),
c AS (SELECT l.*, p.unit_price AS price, p.min_qty AS tier,
             row_number() OVER (PARTITION BY l.org_id, l.order_id, l.line_number, l.sku, l.product_id,
                                l.qty_ordered, l.unit_price, l.line_status, l.contract_id, l.day
                                ORDER BY p.min_qty DESC NULLS LAST, p.unit_price ASC NULLS LAST) AS rn
      FROM l LEFT JOIN contract_price p ON p.org_id = l.org_id AND p.contract_id = l.contract_id AND p.sku = l.sku
        AND p.valid_from <= l.day AND (p.valid_to IS NULL OR l.day <= p.valid_to) AND p.min_qty <= l.qty_ordered)
SELECT org_id, order_id, line_number, sku, qty_ordered, price AS contract_unit_price, tier AS min_qty,
       CASE WHEN price IS NULL THEN NULL ELSE price = unit_price END AS price_matches
FROM c WHERE rn = 1
"""


def export_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Full audit trail per order: distinct status changes and the carrier events of its shipments,
    numbered by time, then source (shipment before status), detail, seq and event."""
    hist = distinct_rows(read_table(spark, root, "order_status_history")).select(
        *ORDER_KEY, F.col("changed_at").alias("at"), F.lit("status").alias("source"), "seq",
        F.col("to_status").alias("event"), F.col("from_status").alias("detail"))
    ships = read_table(spark, root, "shipment").select(*SHIPMENT_KEY, "order_id").dropDuplicates()
    events = distinct_rows(read_table(spark, root, "shipment_event")).join(ships, SHIPMENT_KEY, "inner")
    ev = events.select(*ORDER_KEY, F.col("event_at").alias("at"), F.lit("shipment").alias("source"),
                       F.col("event_seq").alias("seq"), F.col("event_type").alias("event"),
                       F.col("shipment_id").alias("detail"))
    trail = hist.unionByName(ev)
    w = Window.partitionBy(*ORDER_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in ["at", "source", "detail", "seq", "event"]])
    return trail.select(*ORDER_KEY, F.row_number().over(w).cast("long").alias("position"),
                        "at", "source", "seq", "event", "detail")


ORDER_HISTORY_EXPORT_SQL = """
WITH t AS (
  SELECT org_id, order_id, changed_at AS "at", 'status' AS source, seq, to_status AS event, from_status AS detail
  FROM (SELECT DISTINCT * FROM order_status_history)
  UNION ALL
  SELECT e.org_id, s.order_id, e.event_at, 'shipment', e.event_seq, e.event_type, e.shipment_id
  FROM (SELECT DISTINCT * FROM shipment_event) e
  JOIN (SELECT DISTINCT org_id, shipment_id, order_id FROM shipment) s ON e.org_id = s.org_id AND e.shipment_id = s.shipment_id)
SELECT org_id, order_id,
       CAST(row_number() OVER (PARTITION BY org_id, order_id ORDER BY "at" NULLS FIRST, source NULLS FIRST,
            detail NULLS FIRST, seq NULLS FIRST, event NULLS FIRST) AS BIGINT) AS position,
       "at", source, seq, event, detail
FROM t
"""


def match_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Promotions covering each distinct line's SKU (trimmed, upper-cased on both sides) at the time
    its order was placed, ``starts_at <= placed_at < ends_at``: an interval join on tenant and
    SKU."""
    header = distinct_orders(read_table(spark, root, "order_header"), "placed_at")
    lines = distinct_lines(read_table(spark, root, "order_line")).join(header, ORDER_KEY, "inner")
    lines = lines.withColumn("_sku", normalize_code(F.col("sku")))
    promos = read_table(spark, root, "promotion_sku").select(
        F.col("org_id").alias("_org"), normalize_code(F.col("sku")).alias("_psku"), "promotion_id",
        "promo_code", "discount_type", "discount_value", "starts_at", "ends_at")
    cond = [lines.org_id == promos._org, lines._sku == promos._psku,
            promos.starts_at <= lines.placed_at, lines.placed_at < promos.ends_at]
    return lines.join(promos, cond, "inner").select(
        "org_id", "order_id", "line_number", "sku", "promotion_id", "promo_code", "discount_type", "discount_value")


MATCHED_PROMOTIONS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
l AS (SELECT l.*, h.placed_at FROM (SELECT DISTINCT * FROM order_line) l
      JOIN h ON l.org_id = h.org_id AND l.order_id = h.order_id)
SELECT l.org_id, l.order_id, l.line_number, l.sku, p.promotion_id, p.promo_code, p.discount_type, p.discount_value
FROM l JOIN promotion_sku p ON p.org_id = l.org_id AND upper(trim(p.sku)) = upper(trim(l.sku))
  AND p.starts_at <= l.placed_at AND l.placed_at < p.ends_at
"""


# ---------------------------------------------------------------------------------------------
# Category tree

_WALK_SQL = """
WITH RECURSIVE walk(org_id, start, node, path, depth) AS (
  SELECT org_id, category_id, category_id, array(category_id), 0 FROM {cats}
  UNION ALL
  SELECT w.org_id, w.start, e.parent_category_id, array_append(w.path, e.parent_category_id), w.depth + 1
  FROM walk w JOIN {edges} e ON w.org_id = e.org_id AND w.node = e.category_id
  WHERE NOT array_contains(w.path, e.parent_category_id)
)
SELECT org_id, start, node, depth FROM walk
"""


def ancestor_walk(links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every (category, ancestor-or-self, steps) pair of each tenant's tree, following parents until a
    root, a parent that is no category, or a node already on the path (a cycle).

    A recursive CTE: each round is one join of the frontier with the edges, so the work is the sum
    of the chain lengths, and the path check stops cycles.  Because that check ends every walk, the
    session's limits on recursion are lifted.  Returns (walk, categories, edges).
    """
    cats = links.select("org_id", "category_id").distinct()
    edges = links.filter(F.col("parent_category_id").isNotNull()).select(
        "org_id", "category_id", "parent_category_id").distinct()
    spark = links.sparkSession
    for limit in ("Level", "Row"):
        spark.conf.set(f"spark.sql.cteRecursion{limit}Limit", "-1")
    tag = uuid.uuid4().hex[:12]
    cats.createOrReplaceTempView(f"_cats_{tag}")
    edges.createOrReplaceTempView(f"_edges_{tag}")
    walk = spark.sql(_WALK_SQL.format(cats=f"_cats_{tag}", edges=f"_edges_{tag}"))
    # The analysed plan holds the views' plans, so the session's temporary names can go.
    spark.catalog.dropTempView(f"_cats_{tag}")
    spark.catalog.dropTempView(f"_edges_{tag}")
    return walk, cats, edges


def browse_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products in each category or any of its descendants."""
    links = read_table(spark, root, "category_link")
    walk, cats, _ = ancestor_walk(links)
    ancestors = walk.join(cats.withColumnRenamed("category_id", "node"), ["org_id", "node"], "left_semi")
    products = links.filter(F.col("product_id").isNotNull()).select(
        "org_id", F.col("category_id").alias("start"), "product_id").distinct()
    return ancestors.join(products, ["org_id", "start"], "inner").select(
        "org_id", F.col("node").alias("category_id"), "product_id").distinct()


_WALK_DUCKDB = """
WITH RECURSIVE cats AS (SELECT DISTINCT org_id, category_id FROM category_link),
edges AS (SELECT DISTINCT org_id, category_id, parent_category_id FROM category_link WHERE parent_category_id IS NOT NULL),
walk(org_id, start, node, path, depth) AS (
  SELECT org_id, category_id, category_id, [category_id], 0 FROM cats
  UNION ALL
  SELECT w.org_id, w.start, e.parent_category_id, list_append(w.path, e.parent_category_id), w.depth + 1
  FROM walk w JOIN edges e ON w.org_id = e.org_id AND w.node = e.category_id
  WHERE NOT list_contains(w.path, e.parent_category_id))
"""

BROWSE_CATEGORY_SQL = _WALK_DUCKDB + """
SELECT DISTINCT w.org_id, w.node AS category_id, p.product_id
FROM walk w JOIN cats c ON c.org_id = w.org_id AND c.category_id = w.node
JOIN (SELECT DISTINCT org_id, category_id, product_id FROM category_link WHERE product_id IS NOT NULL) p
  ON p.org_id = w.org_id AND p.category_id = w.start
"""


def category_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and root of every category; ``dangling`` when the chain reaches a parent that is no
    category (depth counts the steps taken, root null), ``cycle`` when it runs into a cycle (depth
    and root null), else ``ok``."""
    links = read_table(spark, root, "category_link")
    walk, cats, edges = ancestor_walk(links)
    last = walk.groupBy("org_id", "start").agg(F.max_by(F.struct("node", "depth"), "depth").alias("_t"))
    last = last.select("org_id", "start", F.col("_t.node").alias("node"), F.col("_t.depth").alias("depth"))
    known = cats.select("org_id", F.col("category_id").alias("node"), F.lit(True).alias("_known"))
    parents = edges.select("org_id", F.col("category_id").alias("node"), F.lit(True).alias("_has_parent")).distinct()
    t = last.join(known, ["org_id", "node"], "left").join(parents, ["org_id", "node"], "left")
    status = (F.when(F.col("_known").isNull(), F.lit("dangling"))
              .when(F.col("_has_parent").isNull(), F.lit("ok")).otherwise(F.lit("cycle")))
    return t.select(
        "org_id", F.col("start").alias("category_id"),
        F.when(status == "cycle", F.lit(None)).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.when(status == "ok", F.col("node")).alias("root_category_id"), status.alias("status"))


CATEGORY_DEPTH_SQL = _WALK_DUCKDB + """,
last AS (SELECT org_id, start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY org_id, start),
t AS (SELECT l.*, EXISTS (SELECT 1 FROM cats c WHERE c.org_id = l.org_id AND c.category_id = l.node) AS known,
             EXISTS (SELECT 1 FROM edges e WHERE e.org_id = l.org_id AND e.category_id = l.node) AS has_parent
      FROM last l),
s AS (SELECT *, CASE WHEN NOT known THEN 'dangling' WHEN NOT has_parent THEN 'ok' ELSE 'cycle' END AS status FROM t)
SELECT org_id, start AS category_id, CAST(CASE WHEN status = 'cycle' THEN NULL ELSE depth END AS INTEGER) AS depth,
       CASE WHEN status = 'ok' THEN node END AS root_category_id, status
FROM s
"""


def embed_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with its sorted distinct category ids and its primary category (the
    smallest flagged one, else null): the product-category bridge collapsed to references."""
    links = read_table(spark, root, "category_link").filter(F.col("product_id").isNotNull())
    return links.groupBy("org_id", "product_id").agg(
        F.array_sort(F.collect_set("category_id")).alias("category_ids"),
        F.min(F.when(F.col("is_primary"), F.col("category_id"))).alias("primary_category_id"))


PRODUCT_CATEGORIES_SQL = """
SELECT org_id, product_id, list_sort(list(DISTINCT category_id)) AS category_ids,
       min(category_id) FILTER (WHERE is_primary) AS primary_category_id
FROM category_link WHERE product_id IS NOT NULL GROUP BY org_id, product_id
"""


# ---------------------------------------------------------------------------------------------
# Returns


def link_returns(requests: DataFrame, return_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Resolve each return line to its original order line, keeping the return's own status.

    ``requests`` has (return_id, org_id, order_id, return_status); ``return_lines`` (return_id,
    line_number, order_line_number, sku, qty_returned).  A return line whose order line is missing
    is kept with ``resolved`` false; lines repeated in the order extract are taken once.  If several
    order lines share the number, the one of the returned SKU is taken, else the first by SKU,
    quantity, price and status, so a return line never comes out twice.
    """
    rl = return_lines.join(requests, "return_id", "inner")
    ol = distinct_lines(order_lines).select(
        *ORDER_KEY, F.col("line_number").alias("order_line_number"),
        F.col("sku").alias("ordered_sku"), "qty_ordered", "unit_price",
        F.col("line_status").alias("order_line_status"))
    j = rl.join(ol, ORDER_KEY + ["order_line_number"], "left")
    best = F.struct((~F.col("sku").eqNullSafe(F.col("ordered_sku"))).alias("_other"),
                    "ordered_sku", "qty_ordered", "unit_price", "order_line_status")
    j = j.groupBy(*rl.columns).agg(F.min(best).alias("_best")).select(*rl.columns, "_best.*")
    return j.select("return_id", "line_number", "org_id", "order_id", "order_line_number", "return_status",
                    "sku", "qty_returned", "ordered_sku", "qty_ordered", "unit_price", "order_line_status",
                    F.col("qty_ordered").isNotNull().alias("resolved"))


# ---------------------------------------------------------------------------------------------
# Shipments and the whole model


def shipment_documents(shipment: DataFrame, shipment_event: DataFrame, n: int = 5) -> DataFrame:
    """Shipment documents holding the newest ``n`` distinct carrier events, newest first, with the
    count of all distinct events; a shipment without events has ``[]`` and 0."""
    ships = shipment.select(*SHIPMENT_KEY, "order_id", "shipment_status")
    docs = embed_latest(ships, shipment_event, SHIPMENT_KEY, "events", EVENT_FIELDS, newest_event_first(), n)
    return docs.select(*SHIPMENT_KEY, "order_id", "shipment_status", "event_count", "events")


def embed_recent_shipment_events(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return shipment_documents(read_table(spark, root, "shipment"), read_table(spark, root, "shipment_event"), n)


def shipment_sizes(shipment: DataFrame, shipment_event: DataFrame, n: int = 5) -> DataFrame:
    """Per shipment, the encoded bytes of its document with every distinct event embedded
    (``all_bytes``) and with only the newest ``n`` (``recent_bytes``), laid out as
    ``shipment_documents``; no array is built.

    Each event's element document depends on that event alone, so the full array is a plain
    partial aggregate (one partial row per task for a hot shipment) and the newest ``n`` are a
    per-key top-k that Spark limits before the shuffle.
    """
    ev = shipment_event.select(*SHIPMENT_KEY, *EVENT_FIELDS).dropDuplicates()
    elem = bson_document_size(SCHEMAS["shipment_event"], EVENT_FIELDS, with_object_id=False)
    every = ev.groupBy(*SHIPMENT_KEY).agg(F.count(F.lit(1)).alias("_k"), F.sum(elem).alias("_all"))
    w = Window.partitionBy(*SHIPMENT_KEY).orderBy(*newest_event_first())
    recent = (ev.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
              .groupBy(*SHIPMENT_KEY).agg(F.count(F.lit(1)).alias("_kn"), F.sum(elem).alias("_recent")))
    ships = shipment.select(*SHIPMENT_KEY, "order_id", "shipment_status")
    j = ships.join(every, SHIPMENT_KEY, "left").join(recent, SHIPMENT_KEY, "left")
    k, kn = F.coalesce(F.col("_k"), F.lit(0)), F.coalesce(F.col("_kn"), F.lit(0))
    base = (bson_document_size(SCHEMAS["shipment"], ["org_id", "shipment_id", "order_id", "shipment_status"])
            + element_size("event_count", F.lit(8)))
    all_bytes = base + element_size("events", array_element_overhead(k) + F.coalesce(F.col("_all"), F.lit(0)))
    recent_bytes = base + element_size("events", array_element_overhead(kn) + F.coalesce(F.col("_recent"), F.lit(0)))
    return j.select(*SHIPMENT_KEY, k.cast("long").alias("event_count"), all_bytes.cast("long").alias("all_bytes"),
                    recent_bytes.cast("long").alias("recent_bytes"))


def shipment_collection_sizes(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The shipments collection sized both ways, to decide between embedding every carrier event
    and keeping only the newest ``n`` inline: per variant the documents, total and average bytes,
    the largest document and how many exceed the document size limit."""
    sizes = shipment_sizes(read_table(spark, root, "shipment"), read_table(spark, root, "shipment_event"), n)
    agg = sizes.agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{c}_size") for c in ["all_bytes", "recent_bytes"]],
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(f"{c}_max") for c in ["all_bytes", "recent_bytes"]],
        *[F.count_if(F.col(c) > MAX_DOCUMENT_BYTES).cast("long").alias(f"{c}_over") for c in ["all_bytes", "recent_bytes"]])
    variants = F.array(*[
        F.struct(F.lit(label).alias("variant"), F.col("documents").cast("long").alias("documents"),
                 F.col(f"{c}_size").alias("size"),
                 F.when(F.col("documents") == 0, F.lit(0)).otherwise(
                     F.floor(F.col(f"{c}_size") / F.col("documents"))).cast("long").alias("avgObjSize"),
                 F.col(f"{c}_max").alias("max_bytes"), F.col(f"{c}_over").alias("over_limit"))
        for label, c in [("all_events", "all_bytes"), (f"newest_{n}", "recent_bytes")]])
    return agg.select(F.inline(variants))


def _size_terms(table: str, columns: list[str], prefix: str = "") -> str:
    """SQL for the summed element bytes of ``columns`` of ``table`` in the published layout."""
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    fixed = {T.LongType: 8, T.IntegerType: 4, T.TimestampType: 8, T.DecimalType: 16}
    terms = []
    for c in columns:
        size = next((v for k, v in fixed.items() if isinstance(types[c], k)), None)
        payload = (f"CASE WHEN {prefix}{c} IS NULL THEN 0 ELSE {size} END" if size is not None
                   else f"CASE WHEN {prefix}{c} IS NULL THEN 0 ELSE 5 + strlen({prefix}{c}) END")
        terms.append(f"(2 + {len(c)} + {payload})")
    return " + ".join(terms)


def _index_digits_sql(n: str) -> str:
    return f"(least({n}, 10) + " + " + ".join(
        f"greatest(least({n} - {10 ** (d - 1)}, {9 * 10 ** (d - 1)}), 0) * {d}" for d in range(2, 8)) + ")"


def _shipment_sizes_sql(n: int = 5) -> str:
    order = ("event_seq DESC, event_at DESC, event_type ASC NULLS FIRST, location_code ASC NULLS FIRST, "
             "payload_json ASC NULLS FIRST")
    base = f"5 + 17 + {_size_terms('shipment', ['org_id', 'shipment_id', 'order_id', 'shipment_status'], 's.')} + (2 + 11 + 8)"

    def doc(k: str, b: str) -> str:
        return f"{base} + (2 + 6 + 5 + 2 * {k} + {_index_digits_sql(k)} + {b})"

    def summary(label: str, col: str) -> str:
        return (f"SELECT '{label}' AS variant, CAST(count(*) AS BIGINT) AS documents, "
                f"CAST(coalesce(sum({col}), 0) AS BIGINT) AS size, "
                f"CAST(CASE WHEN count(*) = 0 THEN 0 ELSE floor(sum({col}) / count(*)) END AS BIGINT) AS avgObjSize, "
                f"CAST(coalesce(max({col}), 0) AS BIGINT) AS max_bytes, "
                f"CAST(count(*) FILTER (WHERE {col} > {MAX_DOCUMENT_BYTES}) AS BIGINT) AS over_limit FROM z")

    return f"""
WITH e AS (SELECT DISTINCT org_id, shipment_id, event_seq, event_type, event_at, location_code, payload_json
           FROM shipment_event),
r AS (SELECT org_id, shipment_id, row_number() OVER (PARTITION BY org_id, shipment_id ORDER BY {order}) AS rn,
             5 + {_size_terms('shipment_event', EVENT_FIELDS)} AS b FROM e),
a AS (SELECT org_id, shipment_id, count(*) AS k, sum(b) AS eb, count(*) FILTER (WHERE rn <= {n}) AS kn,
             sum(b) FILTER (WHERE rn <= {n}) AS ebn FROM r GROUP BY org_id, shipment_id),
j AS (SELECT s.*, coalesce(a.k, 0) AS k, coalesce(a.eb, 0) AS eb, coalesce(a.kn, 0) AS kn, coalesce(a.ebn, 0) AS ebn
      FROM shipment s LEFT JOIN a ON s.org_id = a.org_id AND s.shipment_id = a.shipment_id),
z AS (SELECT {doc('k', 'eb')} AS all_bytes, {doc('kn', 'ebn')} AS recent_bytes FROM j s)
{summary('all_events', 'all_bytes')}
UNION ALL
{summary(f'newest_{n}', 'recent_bytes')}
"""


SHIPMENT_COLLECTION_SIZES_SQL = _shipment_sizes_sql()


RECENT_SHIPMENT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT org_id, shipment_id, event_seq, event_type, event_at, location_code, payload_json
           FROM shipment_event),
r AS (SELECT *, row_number() OVER (PARTITION BY org_id, shipment_id ORDER BY event_seq DESC, event_at DESC,
             event_type ASC NULLS FIRST, location_code ASC NULLS FIRST, payload_json ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY org_id, shipment_id) AS cnt FROM e),
a AS (SELECT org_id, shipment_id, max(cnt) AS cnt,
             list({'event_seq': event_seq, 'event_type': event_type, 'event_at': event_at,
                   'location_code': location_code, 'payload_json': payload_json} ORDER BY rn)
               FILTER (WHERE rn <= 5) AS events
      FROM r GROUP BY org_id, shipment_id)
SELECT s.org_id, s.shipment_id, s.order_id, s.shipment_status, CAST(coalesce(a.cnt, 0) AS BIGINT) AS event_count,
       coalesce(a.events, []) AS events
FROM shipment s LEFT JOIN a ON s.org_id = a.org_id AND s.shipment_id = a.shipment_id
"""

# The fulfillment document model: orders embed their lines and status trail, shipments embed their
# five newest carrier events and the full trail is a collection of its own, as are inventory positions.
FULFILLMENT_MODEL = [
    Collection("orders", "order_header", embedded=[
        Embedded("order_line", "lines", ORDER_KEY, LINE_FIELDS,
                 ["line_number", "qty_ordered", "unit_price", "sku", "product_id", "line_status"]),
        Embedded("order_status_history", "status_history", ORDER_KEY,
                 ["seq", "from_status", "to_status", "changed_at", "changed_by", "reason_code"],
                 ["seq", "changed_at"]),
    ]),
    Collection("shipments", "shipment", embedded=[
        Embedded("shipment_event", "events", SHIPMENT_KEY, EVENT_FIELDS, ["event_seq", "event_at"], latest=5,
                 newest_first=["event_seq", "event_at", "event_type", "location_code", "payload_json"]),
    ]),
    Collection("shipment_events", "shipment_event"),
    Collection("inventory_positions", "inventory_position"),
]


def build_fulfillment_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write every collection of the fulfillment model, then return per collection its
    documents and encoded bytes, read back from what was written."""
    tables = {name: read_table(spark, root, name) for name in
              ["order_header", "order_line", "order_status_history", "shipment", "shipment_event",
               "inventory_position"]}
    out = out or new_run_dir(spark, "build_fulfillment_model")
    built = apply_model(tables, FULFILLMENT_MODEL)
    run_together({name: (lambda d=docs, n=name: write_collection(d, f"{out}/{n}")) for name, docs in built.items()})
    parts = []
    for name in built:
        written = spark.read.parquet(f"{out}/{name}")
        size = bson_document_size(written.schema)
        parts.append(written.agg(F.lit(name).alias("collection"), F.count(F.lit(1)).cast("long").alias("documents"),
                                 F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("bytes")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, total encoded size and truncated average size of the orders and shipments
    collections."""
    orders = order_sizes_from(spark, root)
    # Shipment documents with their newest five events, sized from the flat events (no arrays).
    ship_sizes = shipment_sizes(read_table(spark, root, "shipment"), read_table(spark, root, "shipment_event")).select(
        F.col("recent_bytes").alias("bson_bytes"))
    parts = []
    for name, sizes in [("orders", orders), ("shipments", ship_sizes)]:
        s = collection_size_summary(sizes, 1)
        parts.append(s.select(F.lit(name).alias("collection"), "count", "size", "avgObjSize"))
    return parts[0].unionByName(parts[1])


COLLECTION_STATS_SQL = f"""
WITH o AS ({DOCUMENT_SIZES_SQL}),
sh AS ({SHIPMENT_COLLECTION_SIZES_SQL})
SELECT 'orders' AS collection, CAST(count(*) AS BIGINT) AS count, CAST(coalesce(sum(bson_bytes), 0) AS BIGINT) AS size,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE floor(sum(bson_bytes) / count(*)) END AS BIGINT) AS avgObjSize
FROM o
UNION ALL
SELECT 'shipments', documents, size, avgObjSize FROM sh WHERE variant = 'newest_5'
"""


def storage_size_estimate(spark: SparkSession, root: str, codec: str = "snappy",
                          out: str | None = None) -> DataFrame:
    """Estimated stored bytes of each collection: the collection written as block-compressed JSON
    Lines, whose file bytes stand in for the database's compressed storage size.  Reported beside
    the exact encoded data size (from the flat size plans, so the written files are not parsed
    again) and the implied compression."""
    out = out or new_run_dir(spark, "storage_size_estimate")
    ship, ship_event = read_table(spark, root, "shipment"), read_table(spark, root, "shipment_event")
    collections = {
        "orders": (order_documents(read_table(spark, root, "order_header"), read_table(spark, root, "order_line")),
                   order_sizes_from(spark, root).select(F.col("bson_bytes").alias("b"))),
        "shipments": (shipment_documents(ship, ship_event),
                      shipment_sizes(ship, ship_event).select(F.col("recent_bytes").alias("b"))),
    }
    def write(docs: DataFrame, path: str) -> None:
        docs.write.mode("overwrite").option("compression", codec).option("ignoreNullFields", "false").json(path)

    run_together({name: (lambda d=docs, n=name: write(d, f"{out}/{n}")) for name, (docs, _) in collections.items()})
    parts = []
    for name, (_, sizes) in collections.items():
        stored = files_bytes(spark, f"{out}/{name}")
        data = sizes.agg(F.count(F.lit(1)).cast("long").alias("documents"),
                         F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("data_bytes"))
        parts.append(data.crossJoin(stored).select(  # one-row aggregates
            F.lit(name).alias("collection"), "documents", "data_bytes", F.col("bytes").alias("storage_bytes"),
            F.when(F.col("data_bytes") > 0, 1 - F.col("bytes") / F.col("data_bytes")).alias("compression"),
            F.lit(codec).alias("codec")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------------------------
# Carrier payloads


def payload_states(events: DataFrame) -> DataFrame:
    """Each carrier event with its payload parsed: ``absent`` (null), ``valid`` (a JSON object) or
    ``invalid``; the integer ``scan`` value; the payload's UTF-8 bytes."""
    v = F.try_parse_json("payload_json")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    state = (F.when(F.col("payload_json").isNull(), F.lit("absent"))
             .when(v.isNotNull() & is_object, F.lit("valid")).otherwise(F.lit("invalid")))
    scan_v = F.try_variant_get(v, "$.scan", "variant")
    scan = F.when((state == "valid") & (F.schema_of_variant(scan_v) == "BIGINT"),
                  F.try_variant_get(v, "$.scan", "bigint"))
    return events.select("*", state.alias("payload_state"), scan.alias("scan"),
                         F.octet_length("payload_json").alias("payload_bytes"))


def validate_shipment_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every carrier payload; invalid ones are written to a quarantine with the raw text, and
    one row per event is returned."""
    parsed = payload_states(read_table(spark, root, "shipment_event"))
    out = out or new_run_dir(spark, "validate_shipment_payloads")
    write_collection(parsed.filter(F.col("payload_state") == "invalid")
                     .select(*SHIPMENT_KEY, "event_seq", "payload_json"), f"{out}/quarantine")
    return parsed.select(*SHIPMENT_KEY, "event_seq", "payload_state", "scan", "payload_bytes")


SHIPMENT_PAYLOADS_SQL = """
SELECT org_id, shipment_id, event_seq,
       CASE WHEN payload_json IS NULL THEN 'absent'
            WHEN json_valid(payload_json) AND json_type(payload_json) = 'OBJECT' THEN 'valid'
            ELSE 'invalid' END AS payload_state,
       CASE WHEN json_valid(payload_json) AND json_type(payload_json) = 'OBJECT'
                 AND json_type(payload_json, '$.scan') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload_json, '$.scan') AS BIGINT) END AS scan,
       CAST(strlen(payload_json) AS INTEGER) AS payload_bytes
FROM shipment_event
"""
