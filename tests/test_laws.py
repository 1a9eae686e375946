"""Properties of the jobs: round trips, sampling, sketches and reruns."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from docshape.operators.modelling import flatten_children
from docshape.plans import cases, orders
from docshape.sources.tables import SCHEMAS, read_table

D = decimal.Decimal


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_flatten_after_embed_gives_distinct_non_orphan_lines(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    header, line = read_table(spark, root, "order_header"), read_table(spark, root, "order_line")
    flat = flatten_children(orders.order_documents(header, line), "lines", orders.ORDER_KEY)
    expected = line.join(header.select(*orders.ORDER_KEY).distinct(), orders.ORDER_KEY, "left_semi").distinct()
    assert flat.exceptAll(expected).count() == 0 and expected.exceptAll(flat).count() == 0


def test_sample_is_by_parent_key(spark, sf001):
    exact = orders.order_sizes_from(spark, sf001).agg(F.sum("bson_bytes")).first()[0]
    full = orders.sampled_collection_size(spark, sf001, fraction=1.0).first()
    assert full.est_size == pytest.approx(exact)
    for seed in range(3):
        header = orders.key_sample(read_table(spark, sf001, "order_header"), orders.ORDER_KEY, 0.3, seed)
        line = orders.key_sample(read_table(spark, sf001, "order_line"), orders.ORDER_KEY, 0.3, seed)
        # every sampled order keeps all of its lines
        kept = header.select(*orders.ORDER_KEY).distinct()
        all_lines = read_table(spark, sf001, "order_line").join(kept, orders.ORDER_KEY, "left_semi")
        assert all_lines.exceptAll(line.join(kept, orders.ORDER_KEY, "left_semi")).count() == 0


def test_sampled_size_is_close_at_larger_fractions(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = orders.order_sizes_from(spark, root).agg(F.sum("bson_bytes")).first()[0]
    est = orders.sampled_collection_size(spark, root, fraction=0.25, seed=7).first().est_size
    assert abs(est - exact) / exact < 0.05


def test_approximate_distinct_keys_within_five_percent(spark, sf001):
    got = {r.index_fields: r for r in orders.approx_index_distinct_keys(spark, sf001).collect()}
    for label, table, cols in orders.INDEX_CANDIDATES:
        df = read_table(spark, sf001, table)
        exact = df.select(*cols).distinct().count()
        assert got[label].rows == df.count()
        assert abs(got[label].approx_distinct - exact) <= 0.05 * exact


def test_size_quantiles_rank_error(spark, sf001):
    sizes = orders.order_sizes_from(spark, sf001)
    prof = {r.org_id: r for r in orders.document_size_profile(spark, sf001).collect()}
    per_org = sizes.groupBy("org_id").agg(F.sort_array(F.collect_list("bson_bytes")).alias("s")).collect()
    for r in per_org:
        n, s, p = len(r.s), r.s, prof[r.org_id]
        assert p.documents == n and p.max_bytes == s[-1]
        for q, v in [(0.5, p.p50_bytes), (0.99, p.p99_bytes)]:
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _tiny_tables(spark, root):
    """Write a tiny made-up extract: a repeated header, a padded order number, a duplicate order
    number, an orphan line and a repeated line."""
    t = datetime.datetime(2025, 5, 1, 10, 0)
    headers = [("o1", "A", "N-1", "c", None, "USD", "PLACED", t, None, D("10.00")),
               ("o1", "A", "N-1", "c", None, "USD", "PLACED", t, None, D("10.00")),
               ("o1", "B", " N-2 ", "c", None, "USD", " shipped", t, None, D("5.00")),
               ("o1", "C", "N-1", "d", None, "USD", None, t, None, D("0.00"))]
    lines = [("o1", "A", 1, "S1", "p", 2, D("5.0000"), "OPEN"), ("o1", "A", 1, "S1", "p", 2, D("5.0000"), "OPEN"),
             ("o1", "B", 1, "S2", "p", 1, D("4.0000"), "OPEN"), ("o1", "Z", 1, "S3", "p", 1, D("1.0000"), "OPEN")]
    spark.createDataFrame(headers, SCHEMAS["order_header"]).write.parquet(f"{root}/order_header.parquet")
    spark.createDataFrame(lines, SCHEMAS["order_line"]).write.parquet(f"{root}/order_line.parquet")


def test_migration_outputs_and_rerun(spark, scratch):
    _tiny_tables(spark, scratch)
    out = f"{scratch}/out"
    first = orders.migrate_order_documents(spark, scratch, out).collect()
    again = orders.migrate_order_documents(spark, scratch, out).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    docs = {r.order_id: r for r in first}
    assert set(docs) == {"A", "B", "C"} and len(docs["A"].lines) == 1 and docs["C"].lines == []
    assert spark.read.json(f"{out}/orphan_count").first().orphan_lines == 1


def test_clustered_write_refused_on_duplicates(spark, scratch):
    _tiny_tables(spark, scratch)
    out = f"{scratch}/out"
    dups = orders.write_clustered_orders(spark, scratch, out).collect()
    assert [(r.org_id, r.order_number, r.n) for r in dups] == [("o1", "N-1", 2)]
    import os
    assert not os.path.exists(f"{out}/orders")
    orders.write_clustered_orders(spark, scratch, out, allow_duplicates=True)
    assert spark.read.parquet(f"{out}/orders").count() == 3


def test_totals_and_status_counts_on_tiny_data(spark, scratch):
    _tiny_tables(spark, scratch)
    totals = {r.order_id: r for r in orders.check_order_totals(spark, scratch).collect()}
    assert set(totals) == {"B"} and totals["B"].diff == D("1.00")
    counts = {r.order_status: r.orders for r in orders.count_orders_by_status(spark, scratch, ["PLACED", "SHIPPED", "NONE"]).collect()}
    assert counts == {"PLACED": 1, "SHIPPED": 1, "NONE": 0}
    found = orders.find_orders_by_number(read_table(spark, scratch, "order_header"),
                                         spark.createDataFrame([("o1", "N-2")], "org_id string, order_number string"))
    assert [r.order_id for r in found.collect()] == ["B"]


def test_embedded_cardinality_rejects_empty_parent(spark, scratch):
    for name in ["order_header", "order_status_history", "shipment", "shipment_event"]:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([], SCHEMAS["order_line"]).write.parquet(f"{scratch}/order_line.parquet")
    with pytest.raises(Exception):
        orders.embedded_cardinality(spark, scratch).collect()


def test_case_outputs_run(spark, sf001):
    assert cases.validate_case_inputs(spark, sf001).filter(~F.col("valid")).count() > 0
    assert cases.production_document_count(spark, sf001).count() > 0
    assert cases.retarget_indexes(spark, sf001).filter(F.col("action") == "subsumed").count() > 0


def test_child_count_profile(spark, sf001):
    prof = {(r.parent_table, r.child_table): r for r in orders.child_count_profile(spark, sf001).collect()}
    for parent, child, key in orders.EMBEDDING_PAIRS:
        parents = read_table(spark, sf001, parent).select(*key).distinct()
        counts = read_table(spark, sf001, child).groupBy(*key).count()
        ns = sorted(r[0] for r in parents.join(counts, key, "left").select(F.coalesce(F.col("count"), F.lit(0))).collect())
        r = prof[(parent, child)]
        assert (r.parents, r.children, r.max_children) == (len(ns), sum(ns), ns[-1])
        for q, v in [(0.5, r.p50_children), (0.99, r.p99_children)]:
            lo, hi = sum(1 for x in ns if x < v), sum(1 for x in ns if x <= v)
            assert lo - 0.01 * len(ns) - 1 <= q * len(ns) <= hi + 0.01 * len(ns) + 1


def test_small_samples_estimate_the_size_within_five_percent(spark):
    # Orders made up for the test; one of them holds a third of all lines.
    ids = spark.range(100_000).select(F.lit("o").alias("org_id"), F.col("id").cast("string").alias("order_id"), "id")
    lines = ids.select("*", F.explode(F.sequence(F.lit(1), F.when(F.col("id") == 7, 150_000).otherwise(F.col("id") % 5 + 1))).alias("line_number"))

    def filled(rows, table):
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit("1")).cast(f.dataType).alias(f.name)
                             if f.dataType.typeName() != "timestamp" else F.lit(None).cast("timestamp").alias(f.name)
                             for f in SCHEMAS[table].fields]).persist()

    header, line = filled(ids, "order_header"), filled(lines, "order_line")
    exact = orders.order_sizes(header, line).agg(F.sum("bson_bytes")).first()[0]
    misses = [seed for seed in range(12) if abs(orders.estimated_size(header, line, 0.01, seed).first().est_size / exact - 1) > 0.05]
    header.unpersist(), line.unpersist()
    assert not misses
    assert orders.estimated_size(header.limit(0), line.limit(0), 0.01, 0).first() == (0, 0.0)
