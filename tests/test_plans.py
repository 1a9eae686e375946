"""Physical-plan checks: pushed filters, one shuffle per input, partial top-k, no Python in the
order plans, no nested-loop or cartesian joins."""

import pytest
from pyspark.sql import functions as F

from docshape.operators import checks
from docshape.plans import cases, feed, fulfillment, orders
from docshape.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_key_filter_reaches_both_scans(no_aqe, sf001):
    docs = orders.order_documents_from(no_aqe, sf001).filter(F.col("org_id") == "x")
    assert _plan(docs).count("PushedFilters: [IsNotNull(org_id), EqualTo(org_id,x)") + _plan(docs).count(
        "PushedFilters: [EqualTo(org_id,x), IsNotNull(org_id)") >= 2


def _exchange_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]


def test_documents_combine_rows_before_every_shuffle(no_aqe, sf001):
    # Copies and per-order sums are combined map-side: every exchange of the document and size
    # plans reads a partial aggregate, never raw scanned rows, so a hot order or a large group of
    # copies sends one row per task.
    for df in [orders.order_documents_from(no_aqe, sf001), orders.order_sizes_from(no_aqe, sf001)]:
        children = _exchange_children(_plan(df))
        assert children and all("HashAggregate" in c or "ObjectHashAggregate" in c for c in children), children
        assert len(children) <= 4


def test_order_plans_stay_in_the_jvm(no_aqe, sf001):
    for df in [orders.order_documents_from(no_aqe, sf001), orders.order_sizes_from(no_aqe, sf001),
               fulfillment.order_view(no_aqe, sf001), fulfillment.resolve_contract_price(no_aqe, sf001)]:
        p = _plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_per_tenant_top_k_is_cut_before_the_shuffle(no_aqe, sf001):
    p = _plan(orders.largest_orders(no_aqe, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_no_pairwise_joins(no_aqe, sf001):
    for df in [cases.audit_case_indexes(no_aqe, sf001), cases.redundant_indexes(no_aqe, sf001),
               fulfillment.match_promotions(no_aqe, sf001), fulfillment.resolve_contract_price(no_aqe, sf001)]:
        p = _plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_quarantine_combines_copies_before_every_shuffle(no_aqe, sf001):
    line = read_table(no_aqe, sf001, "order_line")
    marked = checks.quarantine_reasons(line, ["org_id", "order_id", "line_number"], ["org_id", "order_id"])
    children = _exchange_children(_plan(marked))
    assert children and all("HashAggregate" in c for c in children), children


def test_key_lookup_nests_only_wanted_lines(no_aqe, sf001):
    header, line = (read_table(no_aqe, sf001, name) for name in ("order_header", "order_line"))
    keys = header.select("org_id", "order_id").limit(3)
    found = orders.find_orders_by_key(header, line, keys)
    plan = _plan(found)
    # Operators print above their inputs: each semi-join follows the aggregate that it feeds.
    assert plan.count("LeftSemi") == 2
    assert plan.index("collect_list") < plan.rindex("LeftSemi")
    assert found.count() == keys.distinct().count()


def test_hours_and_days_are_utc_in_any_session(spark, sf001):
    def rows(job):
        return sorted(map(str, job(spark, sf001).selectExpr("hash(*) AS h").collect()))

    jobs = [feed.events_per_type_window, fulfillment.resolve_contract_price]
    expected = [rows(job) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert [rows(job) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
