"""Row checks on small made-up extracts: copies, nulls and key conflicts, counted per input row."""

from pyspark.sql import functions as F

from docshape.operators import checks

SCHEMA = "org_id string, order_id string, line_number int, sku string"


def _rows(spark):
    # Made-up order lines: one row delivered five times, one with a null sku, two different rows
    # sharing a key (one of them delivered twice), and a clean row.
    data = [("o1", "A", 1, "S1")] * 5 + [("o1", "B", 1, None)] + [("o1", "C", 1, "S1"), ("o1", "C", 1, "S2"),
                                                                    ("o1", "C", 1, "S2"), ("o1", "D", 2, "S3")]
    return spark.createDataFrame(data, SCHEMA)


def test_quarantine_counts_every_input_row_once(spark):
    df = _rows(spark)
    marked = checks.quarantine_reasons(df, ["org_id", "order_id", "line_number"], ["org_id", "order_id", "sku"])
    got = sorted((r.order_id, r.sku, r.rows, tuple(r.reasons)) for r in marked.collect())
    assert got == sorted([
        ("A", "S1", 1, ()), ("A", "S1", 4, ("duplicate_row",)),
        ("B", None, 1, ("null_required",)),
        ("C", "S1", 1, ("key_conflict",)), ("C", "S2", 1, ("key_conflict",)),
        ("C", "S2", 1, ("duplicate_row", "key_conflict")),
        ("D", "S3", 1, ()),
    ])
    assert marked.agg(F.sum("rows")).first()[0] == df.count()


def test_copies_and_conflicts(spark):
    got = sorted((r.order_id, r.sku, r.copies, r.conflict) for r in
                 checks.copies_and_conflicts(_rows(spark), ["org_id", "order_id", "line_number"]).collect())
    assert got == [("A", "S1", 5, False), ("B", None, 1, False), ("C", "S1", 1, True), ("C", "S2", 2, True),
                   ("D", "S3", 1, False)]


def test_unique_check_counts_distinct_rows_when_asked(spark):
    df = _rows(spark)
    key = ["org_id", "order_id", "line_number"]
    every = {r.order_id: r.n for r in checks.check_unique(df, key).collect()}
    distinct = {r.order_id: r.n for r in checks.check_unique(df, key, distinct_rows=True).collect()}
    assert every == {"A": 5, "C": 3} and distinct == {"C": 2}
