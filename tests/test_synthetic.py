"""Synthetic generation: field rules stay in range, draws do not depend on partitioning, child
counts follow the truncated normal, splits add up exactly, and the synthetic order collection
matches the profile of the extracts it was built from."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docshape.operators.synthetic import (
    Choice, Const, DaysAgo, DecimalRange, IntRange, Numbered, Padded, generate_allocations,
    generate_children, generate_rows, rows_like,
)
from docshape.plans import orders, synthetic
from docshape.sources.tables import read_table

AS_OF = datetime(2026, 1, 1, 12, 0, 0)

FIELDS = {
    "key": Padded("K", 22),
    "claim": Padded("CLM-", 6),
    "super_key": Const(None, "string"),
    "status": Choice(("AU", "ST", "PD", "RJ")),
    "copy": IntRange(1, 5),
    "amount": DecimalRange(10, 5000, 12, 2),
    "created": DaysAgo(365, AS_OF),
    "value_date": DaysAgo(365, AS_OF, midnight=True),
}


def test_rows_follow_their_rules(spark):
    rows = generate_rows(spark, 2000, FIELDS, seed=11).collect()
    assert [r.i for r in sorted(rows, key=lambda r: r.i)] == list(range(1, 2001))
    first = min(rows, key=lambda r: r.i)
    assert first.key == "K" + "0" * 21 + "1" and first.claim == "CLM-000001"
    assert {r.status for r in rows} == {"AU", "ST", "PD", "RJ"}
    assert {r.copy for r in rows} == {1, 2, 3, 4, 5}
    assert all(r.super_key is None for r in rows)
    assert all(Decimal("10") <= r.amount <= Decimal("5000") for r in rows)
    for r in rows:
        days = (AS_OF - r.created).total_seconds() / 86400
        assert days == int(days) and 0 <= days <= 365
        assert r.value_date.time() == datetime.min.time() and r.value_date.date() <= AS_OF.date()


def test_rows_do_not_depend_on_partitioning(spark):
    one = generate_rows(spark, 3000, FIELDS, seed=5, partitions=1)
    many = generate_rows(spark, 3000, FIELDS, seed=5, partitions=13)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    other_seed = generate_rows(spark, 3000, FIELDS, seed=6, partitions=1)
    assert one.exceptAll(other_seed).count() > 0


def _expected_children(mean: float) -> float:
    """E[max(1, trunc(X))] for X ~ Normal(mean, 1), by summing k * P(trunc(X) == k)."""
    def cdf(x: float) -> float:
        return 0.5 * (1 + math.erf((x - mean) / math.sqrt(2)))

    # trunc(X) == k for k >= 1 when k <= X < k + 1; everything below 1 becomes 1.
    total = 1 * cdf(2)
    for k in range(2, int(mean) + 12):
        total += k * (cdf(k + 1) - cdf(k))
    return total


@pytest.mark.parametrize("mean", [3.0, 5.0, 0.5])
def test_child_counts_follow_the_truncated_normal(spark, mean):
    n = 20000
    parents = generate_rows(spark, n, {"claim": Padded("CLM-", 6)}, seed=3)
    docs = generate_children(parents, mean, {"amount": DecimalRange(10, 5000, 12, 2)}, seed=3, into="lines")
    got = docs.select(F.size("lines").alias("k"),
                      F.transform("lines", lambda x: x["line_number"]).alias("numbers")).collect()
    assert all(r.k >= 1 and r.numbers == list(range(1, r.k + 1)) for r in got)
    avg = sum(r.k for r in got) / n
    # Standard deviation of one count is at most about 1.1; 20000 draws put the mean within 0.03.
    assert abs(avg - _expected_children(mean)) < 0.03


def test_allocations_sum_to_the_total(spark):
    parents = generate_rows(spark, 3000, {}, seed=9)
    counts = parents.withColumn("k", IntRange(1, 6).column(9, "k", [F.col("i")]))
    split = generate_allocations(counts, 10000.0, F.col("k"), seed=9, into="lines").collect()
    for r in split:
        amounts = [x.amount for x in r.lines]
        assert [x.line_number for x in r.lines] == list(range(1, r.k + 1))
        assert sum(amounts) == Decimal("10000.0000")
        remaining = Decimal("10000")
        for a in amounts[:-1]:
            lo, hi = sorted([Decimal(100), remaining / 2])
            assert lo - Decimal("0.0001") <= a <= hi + Decimal("0.0001")
            remaining -= a
        assert amounts[-1] == remaining


def test_synthetic_collection_matches_its_profile(spark, sf001):
    prof = synthetic.profile_extracts(spark, sf001)
    docs = synthetic.synthetic_order_collection(spark, sf001)
    rows = docs.collect()
    real_orders = orders.distinct_headers(read_table(spark, sf001, "order_header")).count()
    assert len(rows) == real_orders == prof["orders"]
    assert len({(r.org_id, r.order_id) for r in rows}) == len(rows)
    assert {r.order_status for r in rows} <= set(prof["statuses"])
    assert {r.currency_code for r in rows} <= set(prof["currencies"])
    for r in rows:
        assert r.order_total == sum(x.qty_ordered * x.unit_price for x in r.lines)
        assert [x.line_number for x in r.lines] == list(range(1, len(r.lines) + 1))
        for x in r.lines:
            assert prof["qty"][0] <= x.qty_ordered <= prof["qty"][1]
            assert x.line_status in prof["line_statuses"] and x.sku[4:] == x.product_id[4:]
    real = orders.order_documents_from(spark, sf001).select(F.size("lines")).collect()
    assert sorted(len(r.lines) for r in rows) == sorted(r[0] for r in real)
    # The synthetic collection goes through the same sizing as the real one.
    sized = docs.select(orders.bson_document_size(docs.schema).alias("b")).agg(F.min("b"), F.count("b")).first()
    assert sized[1] == len(rows) and sized[0] > 0


def test_rows_like_a_histogram(spark):
    counts = {0: 3, 2: 25_001, 900: 1}
    histogram = spark.createDataFrame(list(counts.items()), "k int, n long")
    rows = [(r.i, r.k) for r in rows_like(histogram, "k", "n").collect()]
    assert sorted(i for i, _ in rows) == list(range(1, 25_006)) and Counter(k for _, k in rows) == counts
    assert rows_like(histogram, "k", "n", scale=2.5).count() == 62_513
    assert rows_like(histogram.limit(0), "k", "n").count() == 0


def test_columns_with_thousands_of_values(spark):
    frame = spark.range(5000).select(F.concat(F.lit("status "), F.col("id") + 1000).alias("s"))
    rule = synthetic.observed_values(frame, "s")
    assert rule == Numbered(5000, 11)
    drawn = generate_rows(spark, 60_000, {"s": rule}, seed=3).agg(F.countDistinct("s"), F.min(F.length("s")), F.max(F.length("s"))).first()
    assert drawn[0] == 5000 and drawn[1] == drawn[2] == 11
