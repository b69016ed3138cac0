"""A whole round on the outbox: capture ERP changes, book web orders, send
products to the shop, purge what was settled."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.plans import capture, intake, requests

REMAINING_COLUMNS = ["tipo", "crud", "codigo_item", "codigo_tienda", "stock", "id_venta", "id_proforma",
                     "ecommerce_status"]


def run_round(spark: SparkSession, tables, base: str, cfg: SyncConfig, run_time: datetime) -> DataFrame:
    """Run one round into the folder ``base`` and return the outbox that remains.

    Captured events and the ledger rows of newly booked orders are appended to a
    table beside the input, which is never changed.  Quotation headers, lines and
    ledger rows land together in ``base``/intake.  Category events stay pending,
    since only a reply of the shop settles them.  ``source_id`` is a row's id in
    the input outbox, null for appended rows.
    """
    source, appended = tables.sync_outbox, f"{base}/appended"
    last = capture.last_id(spark, source)
    capture.capture_and_append(spark, tables, appended, run_time)
    intake.run_intake(spark, tables.webhook_deliveries, tables, f"{base}/intake", cfg, batch_id=0, run_time=run_time)
    intake.append_ledger_to_outbox(spark.read.parquet(f"{base}/intake"), source, appended)
    grown = source.unionByName(capture.appended_events(spark, appended))
    folder = requests.send_pending(spark, grown, tables, f"{base}/cycle", cfg)
    left = spark.read.parquet(f"{folder}/outbox")
    return left.select(F.when(F.col("id") <= last, F.col("id")).alias("source_id"), *REMAINING_COLUMNS,
                       F.col("fecha_actualizacion_stock").isNull().alias("pending"))
