"""A synthetic order collection shaped like the extracts, for sizing runs away from the real data.

The extracts are profiled with Spark (document count, lines per order, value domains and ranges),
and as many synthetic documents are generated from field rules: padded keys, statuses and
currencies drawn from the observed values, line counts distributed exactly as measured, quantities
and prices within the measured ranges, and an order total that equals the sum of its lines.  The
result has the real collection's document count and shape but carries no real value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshape.operators.synthetic import (
    Choice, Const, DaysAgo, DecimalRange, Expr, IntRange, Numbered, Padded, generate_children, generate_fields, rows_like,
)
from docshape.plans.orders import ORDER_KEY, distinct_lines, distinct_orders
from docshape.sources.tables import read_table

# Distinct values up to which a column's own values are drawn; beyond, made-up ones of the same number and length.
MAX_CHOICES = 1000
# Days between placing an order and its promised ship date in synthetic documents.
PROMISE_DAYS = 3


def observed_values(df: DataFrame, column: str, limit: int = MAX_CHOICES) -> tuple | Numbered:
    """The distinct non-null values of ``column``, sorted.  Beyond ``limit`` values the driver gets only their number
    and mean length, and as many made-up values stand for them."""
    known = df.filter(F.col(column).isNotNull())
    values = known.select(column).distinct().orderBy(column).limit(limit + 1).collect()
    if len(values) <= limit:
        return tuple(r[0] for r in values)
    found = known.agg(F.countDistinct(column).alias("n"), F.avg(F.length(column)).alias("width")).first()
    return Numbered(found.n, round(found.width))


def line_counts(header: DataFrame, line: DataFrame) -> DataFrame:
    """How many orders have each number of lines (``lines``, ``orders``), those without lines included."""
    per_order = distinct_lines(line).groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("lines"))
    counts = distinct_orders(header).join(per_order, ORDER_KEY, "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    return counts.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def profile_extracts(spark: SparkSession, root: str) -> dict:
    """Counts, ranges and value domains of the order extracts, each from one aggregate job."""
    header = distinct_orders(read_table(spark, root, "order_header"), "customer_id", "placed_at", "order_status",
                             "currency_code")
    line = distinct_lines(read_table(spark, root, "order_line"))
    h = header.agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("org_id").alias("orgs"),
                   F.approx_count_distinct("customer_id").alias("customers"),
                   F.min("placed_at").alias("first"), F.max("placed_at").alias("last")).first()
    ln = line.agg(F.approx_count_distinct("sku").alias("skus"),
                  F.min("qty_ordered").alias("qty_lo"), F.max("qty_ordered").alias("qty_hi"),
                  F.min("unit_price").alias("price_lo"), F.max("unit_price").alias("price_hi")).first()
    return {
        "orders": h.orders, "orgs": max(1, h.orgs), "customers": max(1, h.customers or 1),
        "as_of": h["last"], "days": max(0, (h["last"] - h["first"]).days) if h["last"] else 0,
        "skus": max(1, ln.skus or 1), "qty": (ln.qty_lo or 1, ln.qty_hi or 1),
        "price": (float(ln.price_lo or 0), float(ln.price_hi or 0)),
        "statuses": observed_values(header, "order_status"),
        "currencies": observed_values(header, "currency_code"),
        "line_statuses": observed_values(line, "line_status"),
    }


def synthetic_orders(profile: dict, counts: DataFrame, scale: float = 1.0, seed: int = 7) -> DataFrame:
    """Synthetic order documents from a profile of the extracts (see ``profile_extracts``) and their ``line_counts``."""
    as_of = profile["as_of"]

    def drawn(values: tuple | Numbered, default: str) -> Choice | Numbered:
        return values if isinstance(values, Numbered) else Choice(values or (default,))

    header = {
        "org_id": Expr(lambda f: F.concat(F.lit("ORG-"), F.lpad(
            IntRange(1, profile["orgs"]).column(seed, "org", [F.col("i")]).cast("string"), 4, "0"))),
        "order_id": Padded("ORD-", 16),
        "order_number": Padded("SO-", 12),
        "customer_id": Expr(lambda f: F.concat(F.lit("CUST-"), F.lpad(
            IntRange(1, profile["customers"]).column(seed, "customer", [F.col("i")]).cast("string"), 10, "0"))),
        "contract_id": Const(None, "string"),
        "currency_code": drawn(profile["currencies"], "USD"),
        "order_status": drawn(profile["statuses"], "PLACED"),
        "placed_at": DaysAgo(profile["days"], as_of),
        "promised_ship_by": Expr(lambda f: f["placed_at"] + F.make_dt_interval(days=F.lit(PROMISE_DAYS))),
    }
    docs = generate_fields(rows_like(counts, "lines", "orders", scale).withColumnRenamed("lines", "_k"), header, seed)
    line_fields = {
        "sku": Expr(lambda f: F.concat(F.lit("SKU-"), F.lpad(f["_sku"].cast("string"), 8, "0"))),
        "product_id": Expr(lambda f: F.concat(F.lit("PRD-"), F.lpad(f["_sku"].cast("string"), 8, "0"))),
        "qty_ordered": IntRange(*profile["qty"]),
        # Whole cents, so quantity times price sums exactly into the two-place order total.
        "unit_price": DecimalRange(*profile["price"], precision=14, scale=2),
        "line_status": drawn(profile["line_statuses"], "OPEN"),
    }
    # The sku number is drawn once per line and shared by sku and product_id.
    fields = {"_sku": IntRange(1, profile["skus"]), **line_fields}
    docs = generate_children(docs, F.col("_k"), fields, seed, "lines")
    line_t = T.StructType([
        T.StructField("line_number", T.IntegerType()), T.StructField("sku", T.StringType()),
        T.StructField("product_id", T.StringType()), T.StructField("qty_ordered", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(14, 4)), T.StructField("line_status", T.StringType())])
    lines = F.transform("lines", lambda x: F.struct(*[x[f.name].cast(f.dataType).alias(f.name) for f in line_t.fields]))
    total = F.aggregate("lines", F.lit(0).cast(T.DecimalType(16, 2)),
                        lambda acc, x: (acc + x["qty_ordered"] * x["unit_price"]).cast(T.DecimalType(16, 2)))
    return docs.select("org_id", "order_id", "order_number", "customer_id", "contract_id", "currency_code",
                       "order_status", "placed_at", "promised_ship_by", total.alias("order_total"),
                       lines.alias("lines"))


def synthetic_order_collection(spark: SparkSession, root: str, scale: float = 1.0, seed: int = 7) -> DataFrame:
    """As many synthetic order documents as the extracts hold orders (times ``scale``)."""
    counts = line_counts(read_table(spark, root, "order_header"), read_table(spark, root, "order_line"))
    return synthetic_orders(profile_extracts(spark, root), counts, scale, seed)
