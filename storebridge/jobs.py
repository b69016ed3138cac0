"""Ready-made jobs over a folder of landed tables.

Each job takes a session and the folder that holds the tables (one parquet
dataset per table, named after it) and returns the job's result as a lazy
DataFrame.  Jobs with side effects (request documents, CSV exports, outbox
appends) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.operators import capture, catalog, history, linking, order_checks, orders, outbox, pricing, reports, sync
from storebridge.operators.snapshots import current_categories
from storebridge.plans import capture as capture_plan
from storebridge.plans import categories as category_plan
from storebridge.plans import full_sync, intake, requests, sync_cycle, sync_round as round_plan, versions
from storebridge.session import materialize, run_dir, shared_dir
from storebridge.streaming import confirmed as stream_confirmed
from storebridge.streaming import orders as stream_orders
from storebridge.streaming import outbox as stream_outbox
from storebridge.streaming.sources import landed_stream
from storebridge.sources import erp as erp_src
from storebridge.sources import shop as shop_src
from storebridge.sources.tables import Tables, read_table

DEFAULT = SyncConfig()


def run_clock() -> datetime:
    """Wall-clock time of a run in UTC, to the microsecond, without zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


# -- catalogue --------------------------------------------------------------

def product_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.product_details(t.erp_products, t.product_lines, t.web_categories)


def sku_map(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.sku_map(t.erp_products, t.shop_products)


def full_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Send the full catalogue: write its request documents, each with the SKUs it
    sends, under the shared folder and return every product as sent."""
    rows = materialize(_catalog(spark, root))
    pages = full_sync.paged(rows, DEFAULT.batch_size)
    full_sync.write_documents(full_sync.request_documents(pages), run_dir(spark, "requests"))
    return rows


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.full_catalog(t.erp_products, t.product_lines, t.web_categories, t.erp_stock,
                                t.erp_prices, t.shop_products, DEFAULT)


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.catalog_drift(_catalog(spark, root), t.shop_products)


def set_ean(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.set_ean(t.shop_products, t.erp_products)


def shop_only_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.shop_only_products(t.shop_products, t.erp_products)


def relink_products(spark: SparkSession, root: str) -> DataFrame:
    """Link shop products that lost their SKU to the ERP product they show, and write the
    requests that give them the SKU again."""
    t = Tables(spark, root)
    links = materialize(linking.relink_products(t.shop_products, t.erp_products))
    requests.sku_documents(links).write.text(run_dir(spark, "requests"))
    return links


def duplicate_shop_skus(spark: SparkSession, root: str) -> DataFrame:
    return catalog.duplicate_shop_skus(read_table(spark, root, "shop_products"))


def catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_pages(read_table(spark, root, "erp_products"), DEFAULT.batch_size)


def sku_page(spark: SparkSession, root: str) -> DataFrame:
    return catalog.sku_page(read_table(spark, root, "erp_products"), page=1, size=DEFAULT.batch_size)


# -- pricing ----------------------------------------------------------------

def best_price_capture(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pricing.best_price_capture(t.erp_prices, t.erp_products)


def best_price_backfill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pricing.best_price_backfill(t.erp_prices, t.erp_products)


def best_price_full(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pricing.best_price_full(t.erp_prices, t.erp_products)


def selling_unit(spark: SparkSession, root: str) -> DataFrame:
    return pricing.selling_unit(read_table(spark, root, "erp_prices"))


# -- reports ----------------------------------------------------------------

def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(read_table(spark, root, "erp_products"))


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_sales(read_table(spark, root, "erp_sales"), store=DEFAULT.store)


def recent_proformas(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_proformas(read_table(spark, root, "erp_proformas"), store=DEFAULT.store)


def recent_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_rates(read_table(spark, root, "exchange_rates"))


def latest_official_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_official_rate(read_table(spark, root, "exchange_rates"))


def export_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Write the store's in-stock SKUs as a headerless CSV under the shared
    folder and return the exported rows in file order."""
    rows = materialize(reports.in_stock(read_table(spark, root, "erp_stock"), DEFAULT.store))
    reports.write_csv_export(rows, run_dir(spark, "in-stock-csv"))
    return rows


def shop_listing(spark: SparkSession, root: str) -> DataFrame:
    return shop_src.shop_listing(read_table(spark, root, "shop_products"), "products")


def scan_shop(spark: SparkSession, root: str) -> DataFrame:
    return shop_src.scan_shop(spark, f"{root.rstrip('/')}/shop_products.parquet", "products")


def scan_erp(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return erp_src.scan_erp(t.erp_stock, t.shop_products, DEFAULT.store)


# -- change capture -------------------------------------------------------------

def stock_inserts(spark: SparkSession, root: str) -> DataFrame:
    return capture.stock_inserts(read_table(spark, root, "erp_stock"))


def stock_updates(spark: SparkSession, root: str) -> DataFrame:
    return capture.stock_updates(read_table(spark, root, "erp_stock"))


def product_inserts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture.product_inserts(t.erp_products, t.product_lines, t.web_categories)


def product_updates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture.product_updates(t.erp_products, t.product_lines, t.web_categories)


def price_inserts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture.price_inserts(t.erp_prices, t.erp_products)


def price_updates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture.price_updates(t.erp_prices, t.erp_products)


def category_changes(spark: SparkSession, root: str) -> DataFrame:
    return capture.category_changes(read_table(spark, root, "web_categories"))


def sale_events(spark: SparkSession, root: str) -> DataFrame:
    return capture.sale_events(read_table(spark, root, "erp_sales"))


def encode_payloads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture.encode_payloads(t.erp_products, t.product_lines, t.web_categories)


def capture_changes(spark: SparkSession, root: str) -> DataFrame:
    """Capture every change between the two latest snapshots and append the
    events to a copy of the outbox under the shared folder; returns the
    appended events as they landed."""
    t = Tables(spark, root)
    return capture_plan.capture_and_append(spark, t, run_dir(spark, "outbox"), run_time=run_clock())


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Name, active flag, price and web store stock of every SKU over time, from the change log."""
    return history.product_history(read_table(spark, root, "sync_outbox"), DEFAULT.store)


# -- outbox -----------------------------------------------------------------

def compact_outbox(spark: SparkSession, root: str) -> DataFrame:
    return outbox.compact_outbox(read_table(spark, root, "sync_outbox"), DEFAULT.compact_limit)


def compact_outbox_by_store(spark: SparkSession, root: str) -> DataFrame:
    return outbox.compact_outbox(read_table(spark, root, "sync_outbox"), DEFAULT.compact_limit, by_store=True)


def clean_skus(spark: SparkSession, root: str) -> DataFrame:
    return outbox.clean_skus(read_table(spark, root, "sync_outbox"))


def route_events(spark: SparkSession, root: str) -> DataFrame:
    return outbox.route_events(read_table(spark, root, "sync_outbox"))


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return outbox.decoded_outbox(read_table(spark, root, "sync_outbox"))


def outbox_backlog(spark: SparkSession, root: str) -> DataFrame:
    return outbox.outbox_backlog(read_table(spark, root, "sync_outbox"))


def latest_per_sku(spark: SparkSession, root: str) -> DataFrame:
    return outbox.latest_per_sku(read_table(spark, root, "sync_outbox"))


def _purged(spark: SparkSession, o: DataFrame, removed: DataFrame, name: str) -> DataFrame:
    """Write the outbox without ``removed`` under the shared folder; return the removed ids."""
    removed = materialize(removed)
    outbox.write_outbox_without(o, removed, run_dir(spark, name))
    return removed


def purge_by_sku(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "sync_outbox")
    return _purged(spark, o, outbox.purge_by_sku(o, outbox.latest_per_sku(o)), "outbox-purged-by-sku")


def _acknowledged(o: DataFrame, by_store: bool) -> DataFrame:
    """A cycle's compacted events, computed once: they are bounded by the cycle
    limit and the purge reads them three times."""
    return materialize(outbox.compact_outbox(o, DEFAULT.compact_limit, by_store=by_store))


def purge_outbox(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "sync_outbox")
    return _purged(spark, o, outbox.purge_outbox(o, _acknowledged(o, False)), "outbox-purged")


def purge_outbox_bounded(spark: SparkSession, root: str) -> DataFrame:
    o = read_table(spark, root, "sync_outbox")
    return _purged(spark, o, outbox.purge_outbox_bounded(o, _acknowledged(o, True)), "outbox-purged-bounded")


# -- incremental sync ---------------------------------------------------------

def _cycle(spark: SparkSession, root: str, by_store: bool = False):
    t = Tables(spark, root)
    return t, _acknowledged(t.sync_outbox, by_store)


def match_shop(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    return sync.match_shop(c, t.shop_products)


def product_patches(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    return sync.product_patches(c, t.shop_products)


def price_patches(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    return sync.price_patches(c, t.shop_products)


def stock_patches(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    return sync.stock_patches(c, t.shop_products, DEFAULT.store)


def drop_noop_patches(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    s = t.shop_products
    return sync.drop_noop_patches(sync.product_patches(c, s), sync.price_patches(c, s),
                                  sync.stock_patches(c, s, DEFAULT.store))


def first_create_per_sku(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    return sync.first_create_per_sku(sync.match_shop(c, t.shop_products))


def backfill_products(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root)
    return sync.backfill_products(c, t.shop_products, t.erp_products, t.erp_prices)


def safe_create_payloads(spark: SparkSession, root: str) -> DataFrame:
    t, c = _cycle(spark, root, by_store=True)
    return sync.safe_create_payloads(c, t.shop_products, t.erp_products, t.product_lines, t.web_categories,
                                     t.erp_stock, t.erp_prices, DEFAULT)


def category_payloads(spark: SparkSession, root: str) -> DataFrame:
    _, c = _cycle(spark, root)
    return sync.category_payloads(c)


# -- order intake -------------------------------------------------------------

def intake_config(spark: SparkSession) -> SyncConfig:
    """Settings of order intake.  The secret that signs deliveries comes from the
    Spark setting ``spark.storebridge.webhookSecret`` or the environment variable
    ``STOREBRIDGE_WEBHOOK_SECRET``; intake fails without one."""
    secret = spark.conf.get("spark.storebridge.webhookSecret", None) or os.environ.get("STOREBRIDGE_WEBHOOK_SECRET")
    return DEFAULT.with_(secret=secret)


def _classified(spark: SparkSession, root: str, written: bool = False) -> DataFrame:
    """Classified and parsed deliveries; ``written`` fixes them for jobs that read them more than once."""
    return orders.prepare_deliveries(read_table(spark, root, "webhook_deliveries"), intake_config(spark).secret, written)


def _parsed(spark: SparkSession, root: str, written: bool = False) -> DataFrame:
    return orders.parse_orders(_classified(spark, root, written))


def verify_signatures(spark: SparkSession, root: str) -> DataFrame:
    return orders.verify_signatures(read_table(spark, root, "webhook_deliveries"), intake_config(spark).secret)


def classify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select("delivery_id", "verdict")


def parse_orders(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root, written=True).select(*orders.PARSED_COLUMNS)


def billing_fields(spark: SparkSession, root: str) -> DataFrame:
    return orders.billing_fields(_parsed(spark, root))


def order_notes(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_notes(_parsed(spark, root))


def order_times(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_times(_parsed(spark, root), DEFAULT.zone)


def vat_split(spark: SparkSession, root: str) -> DataFrame:
    return orders.vat_amounts(_parsed(spark, root), DEFAULT.vat_rate)


def shipping_charge_lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.shipping_charge_lines(_parsed(spark, root), DEFAULT)


def new_orders(spark: SparkSession, root: str) -> DataFrame:
    ledger = orders.ledger_ids(read_table(spark, root, "sync_outbox"))
    return orders.new_orders(_parsed(spark, root), ledger).select("order_id", "delivery_id")


def flag_synced(spark: SparkSession, root: str) -> DataFrame:
    ledger = orders.ledger_ids(read_table(spark, root, "sync_outbox"))
    return orders.flag_synced(_parsed(spark, root), ledger)


def _intake(spark: SparkSession, root: str) -> intake.IntakeResult:
    t = Tables(spark, root)
    return intake.ingest(t.webhook_deliveries, t.sync_outbox, t.erp_prices, t.exchange_rates, t.erp_proformas,
                         intake_config(spark))


def assign_proforma_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cands = orders.intake_candidates(_parsed(spark, root, written=True), orders.ledger_ids(t.sync_outbox))
    return orders.assign_proforma_ids(cands, orders.last_proforma_id(t.erp_proformas))


def proforma_headers(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).headers


def proforma_lines(spark: SparkSession, root: str) -> DataFrame:
    return _intake(spark, root).lines


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the ledger row of every newly booked order to a copy of the outbox
    under the shared folder; returns the rows."""
    rows = materialize(_intake(spark, root).ledger)
    stamped = rows.withColumn("fecha_transaccion", F.lit(run_clock()).cast("timestamp_ntz"))
    intake.append_ledger(stamped, read_table(spark, root, "sync_outbox"), run_dir(spark, "outbox"))
    return rows


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """One intake run over all landed deliveries into a fresh store, whose ledger
    rows are then appended to the outbox; returns each delivery's outcome as committed."""
    t = Tables(spark, root)
    path = run_dir(spark, "intake")
    outcomes = intake.run_intake(spark, t.webhook_deliveries, t, path, intake_config(spark), batch_id=0,
                                 run_time=run_clock())
    intake.append_ledger_to_outbox(spark.read.parquet(path), t.sync_outbox, run_dir(spark, "outbox"))
    return outcomes


def commit_proformas(spark: SparkSession, root: str) -> DataFrame:
    """Land one intake batch in one write and read the three tables back from it:
    one row per committed order with its header, line count and ledger status."""
    t = Tables(spark, root)
    path = run_dir(spark, "intake")
    intake.run_intake(spark, t.webhook_deliveries, t, path, intake_config(spark), batch_id=0, run_time=run_clock())
    return intake.committed_orders(spark.read.parquet(path))


def purge_orders(spark: SparkSession, root: str) -> DataFrame:
    """Undo the web orders whose ledger status is cancelled, landing the three
    reduced tables together; returns what was removed."""
    t = Tables(spark, root)
    o = t.sync_outbox
    ids = o.filter((F.col("tipo") == 3) & (F.col("ecommerce_status") == 5)).select("id_venta")
    result = intake.purge_orders(ids, o, t.erp_proformas, t.erp_proforma_lines)
    intake.write_purge(result, run_dir(spark, "purge"))
    return result["report"]


# -- sync cycles and full sync ------------------------------------------------

def plan_sync(spark: SparkSession, root: str) -> DataFrame:
    """Run one incremental cycle: write its category and product requests and the
    purged outbox together, and return what was sent and acknowledged."""
    t = Tables(spark, root)
    plan = sync_cycle.plan_cycle(t.sync_outbox, t.shop_products, t.erp_products, t.erp_prices, DEFAULT)
    versions.land({"categories": plan.categories, "requests": requests.documents(sync_cycle.sent_objects(plan)),
                   "outbox": outbox.remove_ids(t.sync_outbox, plan.removed)}, run_dir(spark, "cycle"))
    return plan.events


def _sent(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    folder = requests.send_pending(spark, t.sync_outbox, t, run_dir(spark, "cycle"), DEFAULT)
    return spark.read.parquet(f"{folder}/objects")


def incremental_requests(spark: SparkSession, root: str) -> DataFrame:
    """Send everything the pending outbox changes in the shop and purge what that
    settles; returns a row per product sent."""
    return _sent(spark, root)


def shop_requests_applied(spark: SparkSession, root: str) -> DataFrame:
    """The shop catalogue as it stands once the shop has taken those requests."""
    return requests.shop_with_requests(read_table(spark, root, "shop_products"), _sent(spark, root))


def sync_round(spark: SparkSession, root: str) -> DataFrame:
    """Capture ERP changes, book web orders, send products and purge; returns the
    outbox that remains."""
    return round_plan.run_round(spark, Tables(spark, root), run_dir(spark, "round"), intake_config(spark), run_clock())


def purge_confirmed(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed outbox and the shop's replies, purge what the shop confirmed and write
    the outbox without it; returns the purged events, each with its request."""
    events = landed_stream(spark, root, "sync_outbox", files="sync_outbox.parquet")
    replies = landed_stream(spark, root, "shop_replies", files="shop_replies.parquet")
    base = run_dir(spark, "confirmed")
    stream_confirmed.run_confirmed_purge(events, replies, f"{base}/purged", f"{base}/checkpoint").awaitTermination()
    purged = stream_confirmed.purged_events(spark, f"{base}/purged")
    outbox.write_outbox_without(read_table(spark, root, "sync_outbox"), purged, f"{base}/outbox")
    return purged


def settle_categories(spark: SparkSession, root: str) -> DataFrame:
    """Publish changed categories until the shop has answered all it can; the categories with
    their shop ids and the outbox left after it are written together."""
    t = Tables(spark, root)
    settled = category_plan.settle_categories(t.web_categories, t.sync_outbox, t.category_replies)
    ids = settled.categories.select("codcat", "woocommerce_id")
    versions.land({"categories": current_categories(t.web_categories).drop("woocommerce_id").join(ids, "codcat"),
                   "outbox": category_plan.outbox_after(t.sync_outbox, settled, run_clock())}, run_dir(spark, "categories"))
    return settled.categories.select("codcat", "woocommerce_id", "replies_used", "pending")


def sync_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Loss-free cycles, each taking every pending group, until the outbox has
    nothing left to send; one row per cycle."""
    t = Tables(spark, root)
    return sync_cycle.sync_convergence(spark, t, run_dir(spark, "converge"),
                                       DEFAULT.with_(safe=True, compact_limit=None))


def batch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Cut the full catalogue into numbered requests, write one JSON request
    document per page under the shared folder, and return each SKU's request
    number and action."""
    pages = materialize(full_sync.paged(_catalog(spark, root), DEFAULT.batch_size))
    full_sync.write_documents(full_sync.request_documents(pages), run_dir(spark, "requests"))
    return pages.select("sku", "request_no", "action")


def resume_full_sync(spark: SparkSession, root: str) -> DataFrame:
    """Run (or resume) the full sync into a fresh state folder and return what was sent."""
    state = full_sync.new_state_dir(shared_dir(spark))
    # The catalogue feeds both the paging and the report of what was sent.
    cat = materialize(_catalog(spark, root))
    full_sync.run_full_sync(spark, cat, state, DEFAULT.batch_size)
    return full_sync.sent_catalog(spark, cat, state)


# -- replies of the shop --------------------------------------------------------

def check_replies(spark: SparkSession, root: str) -> DataFrame:
    return sync.check_replies(read_table(spark, root, "shop_replies"))


def pending_skus(spark: SparkSession, root: str) -> DataFrame:
    """Every current SKU, done once a reply to the full sync lists it."""
    t = Tables(spark, root)
    skus = catalog.current_skus(t.erp_products).select(F.col("coditm").alias("sku"))
    return full_sync.pending_skus(full_sync.progress_table(skus, None), full_sync.echoed_skus(t.shop_replies))


def sync_progress(spark: SparkSession, root: str) -> DataFrame:
    return full_sync.sync_progress(pending_skus(spark, root))


def apply_category_replies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    events = outbox.compact_outbox(t.sync_outbox.filter(F.col("tipo") == outbox.CATEGORY_TYPE), None)
    return sync.apply_category_replies(current_categories(t.web_categories), sync.category_payloads(events),
                                       t.category_replies)


def redact_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors in the shop's category replies, with API keys masked."""
    errors = read_table(spark, root, "category_replies").filter(F.col("error").isNotNull())
    return outbox.redact_errors(errors, "error")


def migrate_outbox(spark: SparkSession, root: str) -> DataFrame:
    return capture.migrate_outbox(read_table(spark, root, "old_outbox"))


# -- streams ----------------------------------------------------------------

def latest_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed outbox through the compaction state and return the view it keeps."""
    events = landed_stream(spark, root, "sync_outbox", files="sync_outbox.parquet")
    base = run_dir(spark, "latest-events")
    stream_outbox.run_latest_event_stream(events, f"{base}/view", f"{base}/checkpoint").awaitTermination()
    return stream_outbox.latest_events(spark, f"{base}/view")


def order_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed deliveries through intake and return every delivery's outcome."""
    t = Tables(spark, root)
    deliveries = landed_stream(spark, root, "webhook_deliveries", files="webhook_deliveries.parquet")
    base = run_dir(spark, "order-stream")
    stream_orders.run_order_stream(spark, deliveries, t, f"{base}/store", f"{base}/checkpoint",
                                   intake_config(spark)).awaitTermination()
    return intake.outcomes_view(spark.read.parquet(f"{base}/store"))


def outbox_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed outbox through timed sync cycles, without loss and without a
    limit on a cycle's events; returns each cycle's plan rows."""
    t = Tables(spark, root)
    events = landed_stream(spark, root, "sync_outbox", files="sync_outbox.parquet")
    base = run_dir(spark, "outbox-stream")
    stream_outbox.run_outbox_stream(spark, events, t, f"{base}/state", f"{base}/checkpoint",
                                    DEFAULT.with_(safe=True, compact_limit=None)).awaitTermination()
    return spark.read.parquet(f"{base}/state/cycles")


# -- order follow-up ------------------------------------------------------------

def allocate_order_stock(spark: SparkSession, root: str) -> DataFrame:
    return order_checks.allocate_order_stock(_parsed(spark, root), read_table(spark, root, "erp_stock"), DEFAULT.store)


def order_price_check(spark: SparkSession, root: str) -> DataFrame:
    return order_checks.order_price_check(_parsed(spark, root), read_table(spark, root, "sync_outbox"))


def refresh_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Write the outbox with the newest status of every booked order under the
    shared folder; returns the ledger rows that changed."""
    o = read_table(spark, root, "sync_outbox")
    changes = materialize(order_checks.refresh_order_status(_parsed(spark, root), o))
    order_checks.with_new_status(o, changes).write.parquet(run_dir(spark, "outbox-status"))
    return changes


def restock_orders(spark: SparkSession, root: str) -> DataFrame:
    """What the other stores send to the web store, and what must be bought, for all open orders."""
    stock = read_table(spark, root, "erp_stock")
    return order_checks.restock_orders(order_checks.allocate_order_stock(_parsed(spark, root), stock, DEFAULT.store), stock,
                                       DEFAULT.store)


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_checks.reconcile_orders(_parsed(spark, root), t.sync_outbox, t.erp_proformas, t.erp_proforma_lines)


# -- further reports ----------------------------------------------------------

def store_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_stock_summary(read_table(spark, root, "erp_stock"))


def price_choice_disagreements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pricing.price_choice_disagreements(t.erp_prices, t.erp_products)


def intake_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily intake report over all landed deliveries."""
    t = Tables(spark, root)
    return intake.intake_summary(_intake(spark, root), t.webhook_deliveries)


def intake_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected deliveries of an intake run over all landed deliveries, with
    the reason and arrival time, for follow-up with the shop."""
    t = Tables(spark, root)
    rejected = _intake(spark, root).outcomes.filter(F.col("outcome") == "rejected")
    arrived = t.webhook_deliveries.select("delivery_id", "received_at", "topic").distinct()
    return rejected.join(arrived, "delivery_id", "left").select(
        "delivery_id", "order_id", "received_at", "topic", "reason")


def quotation_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.quotation_gaps(t.sync_outbox, t.erp_proformas, t.erp_proforma_lines)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.monthly_sales(t.erp_sales, t.exchange_rates)


def cross_sells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.cross_sells(t.erp_proforma_lines, t.erp_products, t.shop_products)
