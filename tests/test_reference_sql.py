"""Each query against the SQL that states its result, on the regular and the odd tables."""

import pytest

from docshape.plans import cases, feed, fulfillment, orders
from tests.compare import assert_same, duck

CASES = [
    (orders.migrate_order_documents, orders.ORDER_DOCUMENTS_SQL),
    (orders.flatten_order_lines, orders.FLATTENED_ORDER_LINES_SQL),
    (orders.project_order_fields, orders.PROJECTED_ORDER_FIELDS_SQL),
    (orders.check_migration_parity, orders.MIGRATION_PARITY_SQL),
    (orders.load_and_quarantine_extracts, orders.QUARANTINE_COUNTS_SQL),
    (orders.write_clustered_orders, orders.CLUSTERED_ORDER_DUPLICATES_SQL),
    (orders.find_orders_by_key_job, orders.FOUND_ORDERS_BY_KEY_SQL),
    (orders.find_order_lines_job, orders.FOUND_ORDER_LINES_SQL),
    (orders.find_orders_by_number_job, orders.FOUND_ORDERS_BY_NUMBER_SQL),
    (orders.count_orders_by_status, orders.ORDERS_BY_STATUS_SQL),
    (orders.customer_order_page, orders.CUSTOMER_ORDER_PAGE_SQL),
    (orders.check_order_totals, orders.ORDER_TOTAL_MISMATCH_SQL),
    (orders.deduplicate_extract, orders.DEDUPLICATED_LINES_SQL),
    (orders.check_unique_keys, orders.UNIQUE_KEY_VIOLATIONS_SQL),
    (orders.check_orphans, orders.ORPHANS_SQL),
    (orders.check_column_rules, orders.COLUMN_RULE_VIOLATIONS_SQL),
    (orders.embedded_cardinality, orders.EMBEDDED_CARDINALITY_SQL),
    (orders.document_sizes, orders.DOCUMENT_SIZES_SQL),
    (orders.size_order_collection, orders.ORDER_COLLECTION_SIZE_SQL),
    (orders.index_stats, orders.INDEX_STATS_SQL),
    (orders.largest_orders, orders.LARGEST_ORDERS_SQL),
    (fulfillment.current_order_status, fulfillment.CURRENT_ORDER_STATUS_SQL),
    (fulfillment.inventory_view, fulfillment.INVENTORY_VIEW_SQL),
    (fulfillment.resolve_contract_price, fulfillment.RESOLVED_CONTRACT_PRICE_SQL),
    (fulfillment.export_order_history, fulfillment.ORDER_HISTORY_EXPORT_SQL),
    (fulfillment.match_promotions, fulfillment.MATCHED_PROMOTIONS_SQL),
    (fulfillment.browse_category, fulfillment.BROWSE_CATEGORY_SQL),
    (fulfillment.category_depth, fulfillment.CATEGORY_DEPTH_SQL),
    (fulfillment.embed_product_categories, fulfillment.PRODUCT_CATEGORIES_SQL),
    (fulfillment.embed_recent_shipment_events, fulfillment.RECENT_SHIPMENT_EVENTS_SQL),
    (fulfillment.validate_shipment_payloads, fulfillment.SHIPMENT_PAYLOADS_SQL),
    (fulfillment.shipment_collection_sizes, fulfillment.SHIPMENT_COLLECTION_SIZES_SQL),
    (fulfillment.collection_stats, fulfillment.COLLECTION_STATS_SQL),
    (cases.extract_indexes, cases.EXTRACTED_INDEXES_SQL),
    (cases.audit_case_indexes, cases.REDUNDANT_DDL_INDEXES_SQL),
    (feed.events_per_type_window, feed.HOURLY_EVENT_COUNTS_SQL),
    (feed.database_stats, feed.DATABASE_STATS_SQL),
    (feed.approval_changes, feed.APPROVAL_CHANGES_SQL),
    (cases.production_document_count, cases.PRODUCTION_DOCUMENT_COUNT_SQL),
    (cases.case_catalog, cases.CASE_CATALOG_SQL),
    (fulfillment.order_view, fulfillment.ORDER_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, which, job, sql):
    root = f"{data_dir}/{which}"
    assert_same(job(spark, root), duck(root), sql)
