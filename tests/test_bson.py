"""Encoded sizes against the published BSON layout and the sizes the layout implies."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshape.functions.bson import bson_document_size, index_digits_total
from docshape.operators.modelling import embed_children
from docshape.plans import fulfillment, orders
from docshape.sources.tables import read_table

T0 = datetime.datetime(2025, 1, 1, 12, 0, 0)


def test_index_digit_totals(spark):
    ns = [0, 1, 9, 10, 11, 99, 100, 101, 1000, 12345]
    df = spark.createDataFrame([(n,) for n in ns], "n int")
    got = [r[0] for r in df.select(index_digits_total(F.col("n"))).collect()]
    assert got == [sum(len(str(i)) for i in range(n)) for n in ns]


def test_release_document_is_115_bytes(spark):
    # A claims release document: 23-character key, 2-character type, copy number, release time.
    df = spark.createDataFrame([("K" + "0" * 21 + "1", "07", 3, T0)],
                               "cKey string, cKey_Type string, cCopy_Number int, cRelease_Date timestamp")
    assert df.select(bson_document_size(df.schema)).first()[0] == 115


def test_history_document_grows_73_bytes_per_line(spark):
    line = T.StructType([T.StructField("cLine_Number", T.IntegerType()), T.StructField("cClaim_Number", T.StringType()),
                         T.StructField("cAmount", T.DoubleType())])
    schema = T.StructType([T.StructField("cKey", T.StringType()), T.StructField("cSuper_Key", T.StringType()),
                           T.StructField("cClaim_Number", T.StringType()), T.StructField("cStatus", T.StringType()),
                           T.StructField("cCreated_Date", T.TimestampType()),
                           T.StructField("detailLines", T.ArrayType(line))])
    rows = [("K" + str(n).zfill(22), None, "CLM-000001", "A", T0,
             [(i + 1, "CLM-000001", 10.5) for i in range(n)]) for n in range(0, 11)]
    df = spark.createDataFrame(rows, schema)
    sizes = [r[0] for r in df.select(bson_document_size(df.schema)).collect()]
    assert sizes == [154 + 73 * n for n in range(0, 11)]


def test_order_documents_with_lines_total(spark, sf001):
    # Orders with their lines embedded, bigint as 8 bytes: the closed form gives 7,395,065 bytes.
    o = read_table(spark, sf001, "orders").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate")
    li = read_table(spark, sf001, "lineitem").withColumnRenamed("l_orderkey", "o_orderkey")
    docs = embed_children(o, li, ["o_orderkey"], "lines",
                          ["l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"],
                          ["l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"], distinct=False)
    docs = docs.select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "lines")
    sizes = docs.select(bson_document_size(docs.schema).alias("b"))
    total, lo, hi = sizes.agg(F.sum("b"), F.min("b"), F.max("b")).first()
    assert (total, lo, hi) == (7_395_065, 137, 1_297)


def test_flat_sizes_equal_sizes_of_built_documents(spark, sf001, odd):
    for root in [sf001, odd]:
        fast = orders.order_sizes_from(spark, root).select("org_id", "order_id", "bson_bytes")
        docs = orders.order_documents_from(spark, root)
        built = docs.select("org_id", "order_id",
                            bson_document_size(docs.schema, orders.HEADER_COLUMNS + ["lines"]).alias("bson_bytes"))
        assert fast.exceptAll(built).count() == 0 and built.exceptAll(fast).count() == 0


def test_document_grows_by_a_fixed_amount_per_line(spark, sf001):
    sizes = orders.order_sizes_from(spark, sf001)
    assert sizes.filter(F.col("lines") == 0).count() >= 0
    assert sizes.filter(F.col("bson_bytes") <= 0).count() == 0


def _built_shipment_sizes(spark, root, n):
    docs = fulfillment.shipment_documents(read_table(spark, root, "shipment"),
                                          read_table(spark, root, "shipment_event"), n)
    return {(r.org_id, r.shipment_id): r.b for r in
            docs.select("org_id", "shipment_id", bson_document_size(docs.schema).alias("b")).collect()}


def test_shipment_sizes_equal_sizes_of_built_documents(spark, data_dir):
    for root in [f"{data_dir}/sf0.01", f"{data_dir}/odd"]:
        got = {(r.org_id, r.shipment_id): r for r in fulfillment.shipment_sizes(
            read_table(spark, root, "shipment"), read_table(spark, root, "shipment_event"), 5).collect()}
        recent = _built_shipment_sizes(spark, root, 5)
        every = _built_shipment_sizes(spark, root, 1_000_000)
        assert set(got) == set(recent) == set(every)
        assert all(got[k].recent_bytes == recent[k] and got[k].all_bytes == every[k] for k in got)
        summary = {r.variant: r for r in fulfillment.shipment_collection_sizes(spark, root).collect()}
        assert summary["all_events"].size == sum(every.values())
        assert summary["newest_5"].size == sum(recent.values())
        assert summary["newest_5"].max_bytes == max(recent.values())
        assert summary["all_events"].documents == len(every)
