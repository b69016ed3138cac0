"""Each job against a DuckDB statement of what it returns, on the sample tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from storebridge import jobs
from storebridge.operators import capture, catalog, history, linking, outbox, pricing, reports, sync
from storebridge.plans import intake
from storebridge.streaming import confirmed

CASES = [
    (jobs.product_details, catalog.PRODUCT_DETAILS_SQL),
    (jobs.sku_map, catalog.SKU_MAP_SQL),
    (jobs.full_catalog, catalog.FULL_CATALOG_SQL),
    (jobs.best_price_capture, pricing.BEST_PRICE_CAPTURE_SQL),
    (jobs.best_price_backfill, pricing.BEST_PRICE_BACKFILL_SQL),
    (jobs.best_price_full, pricing.BEST_PRICE_FULL_SQL),
    (jobs.selling_unit, pricing.SELLING_UNIT_SQL),
    (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    (jobs.recent_sales, reports.RECENT_SALES_SQL),
    (jobs.recent_proformas, reports.RECENT_PROFORMAS_SQL),
    (jobs.recent_rates, reports.RECENT_RATES_SQL),
    (jobs.latest_official_rate, reports.LATEST_OFFICIAL_RATE_SQL),
    (jobs.export_in_stock, reports.EXPORT_IN_STOCK_SQL),
    (jobs.stock_inserts, capture.STOCK_INSERTS_SQL),
    (jobs.stock_updates, capture.STOCK_UPDATES_SQL),
    (jobs.product_inserts, capture.PRODUCT_INSERTS_SQL),
    (jobs.product_updates, capture.PRODUCT_UPDATES_SQL),
    (jobs.category_changes, capture.CATEGORY_CHANGES_SQL),
    (jobs.sale_events, capture.SALE_EVENTS_SQL),
    (jobs.compact_outbox, outbox.COMPACT_OUTBOX_SQL),
    (jobs.compact_outbox_by_store, outbox.COMPACT_OUTBOX_BY_STORE_SQL),
    (jobs.clean_skus, outbox.CLEAN_SKUS_SQL),
    (jobs.route_events, outbox.ROUTE_EVENTS_SQL),
    (jobs.outbox_backlog, outbox.OUTBOX_BACKLOG_SQL),
    (jobs.latest_per_sku, outbox.LATEST_PER_SKU_SQL),
    (jobs.purge_by_sku, outbox.PURGE_BY_SKU_SQL),
    (jobs.purge_outbox, outbox.PURGE_OUTBOX_SQL),
    (jobs.purge_outbox_bounded, outbox.PURGE_OUTBOX_BOUNDED_SQL),
    (jobs.match_shop, sync.MATCH_SHOP_SQL),
    (jobs.first_create_per_sku, sync.FIRST_CREATE_PER_SKU_SQL),
    (jobs.latest_event_stream, outbox.LATEST_EVENTS_SQL),
    (jobs.price_inserts, capture.PRICE_INSERTS_SQL),
    (jobs.price_updates, capture.PRICE_UPDATES_SQL),
    (jobs.shop_only_products, catalog.SHOP_ONLY_PRODUCTS_SQL),
    (jobs.duplicate_shop_skus, catalog.DUPLICATE_SHOP_SKUS_SQL),
    (jobs.catalog_pages, catalog.CATALOG_PAGES_SQL),
    (jobs.sku_page, catalog.SKU_PAGE_SQL),
    (jobs.shop_listing, catalog.SHOP_LISTING_SQL),
    (jobs.scan_erp, catalog.SCAN_ERP_SQL),
    (jobs.batch_requests, catalog.BATCH_REQUESTS_SQL),
    (jobs.catalog_drift, catalog.CATALOG_DRIFT_SQL),
    (jobs.safe_create_payloads, sync.SAFE_CREATE_PAYLOADS_SQL),
    (jobs.purge_orders, intake.PURGE_ORDERS_SQL),
    (jobs.store_stock_summary, reports.STORE_STOCK_SUMMARY_SQL),
    (jobs.price_choice_disagreements, pricing.PRICE_CHOICE_DISAGREEMENTS_SQL),
    (jobs.migrate_outbox, capture.MIGRATE_OUTBOX_SQL),
    (jobs.quotation_gaps, reports.QUOTATION_GAPS_SQL),
    (jobs.product_history, history.PRODUCT_HISTORY_SQL),
    (jobs.relink_products, linking.RELINK_PRODUCTS_SQL),
    (jobs.cross_sells, reports.CROSS_SELLS_SQL),
    (jobs.monthly_sales, reports.MONTHLY_SALES_SQL),
    (jobs.purge_confirmed, confirmed.PURGE_CONFIRMED_SQL),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, duck, job, sql):
    got = _rows(job(spark, folder).collect())
    want = _rows(duck.execute(sql).fetchall())
    assert got == want
