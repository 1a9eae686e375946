"""Jobs over the extracts where rows are missing or ambiguous."""

from docshape.plans import cases, fulfillment, orders
from docshape.sources.tables import SCHEMAS


def test_quarantine_of_empty_extracts(spark, tmp_path):
    for name in orders.EXTRACTS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert orders.load_and_quarantine_extracts(spark, str(tmp_path)).collect() == []


def test_return_line_takes_one_order_line(spark):
    """Two order lines share number 1; the made-up return names the SKU of the second."""
    lines = spark.createDataFrame([("o", "1", 1, sku, "p", 2, None, "SHIPPED") for sku in "ab"],
                                  "org_id string, order_id string, line_number int, sku string, product_id string, "
                                  "qty_ordered int, unit_price decimal(14,4), line_status string")
    requests = spark.createDataFrame([("r", "o", "1", "APPROVED")], "return_id string, org_id string, order_id string, return_status string")
    returned = spark.createDataFrame([("r", 1, 1, "b", 1), ("r", 2, 9, "b", 1)],
                                     "return_id string, line_number int, order_line_number int, sku string, qty_returned int")
    rows = fulfillment.link_returns(requests, returned, lines).orderBy("line_number").collect()
    assert [(r.line_number, r.ordered_sku, r.resolved) for r in rows] == [(1, "b", True), (2, None, False)]


def test_index_audit_counts_skipped_pieces(spark, tmp_path):
    files = [("c", "a.sql", "ddl", "CREATE INDEX i ON t (a); CREATE TABLE t (a int); CREATE INDEX j ON t (a, b);")]
    spark.createDataFrame(files, "case_name string, path string, kind string, content string").write.parquet(f"{tmp_path}/case_files.parquet")
    pairs = cases.audit_case_indexes(spark, str(tmp_path), f"{tmp_path}/audit").collect()
    assert [(r.shorter, r.longer) for r in pairs] == [("i", "j")]
    assert spark.read.parquet(f"{tmp_path}/audit/skipped_pieces").first().skipped == 1
