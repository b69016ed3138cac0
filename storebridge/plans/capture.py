"""Capture run: derive events from two snapshots and append them to the outbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge import schemas
from storebridge.functions.numbering import number_rows
from storebridge.operators import capture
from storebridge.session import path_exists


def capture_and_append(spark: SparkSession, tables, outbox_path: str, run_time: datetime) -> DataFrame:
    """Capture the changes between the two latest snapshots and append them at ``outbox_path``.

    New ids continue after the largest id of ``tables.sync_outbox`` and of what
    earlier runs appended, so no id is used twice.  Returns this run's events as
    written.
    """
    known = known_ids(spark, tables.sync_outbox, outbox_path)
    last = last_id(spark, known)
    events = capture.capture_changes(tables.erp_stock, tables.erp_products, tables.erp_prices,
                                     tables.product_lines, tables.web_categories, known,
                                     run_time)
    append_events(events, outbox_path)
    return appended_events(spark, outbox_path).filter(F.col("id") > last).select(*schemas.OUTBOX_OUT_COLUMNS)


def capture_missed(spark: SparkSession, tables, outbox_path: str, run_time: datetime) -> DataFrame:
    """Capture every change between all neighbouring snapshots that no earlier run has captured,
    and append the events at ``outbox_path``.

    Ids continue as in ``capture_and_append`` and follow the snapshots.  The
    appended events land in one write as the partition of their newest snapshot, which also
    records how far the capture has come: a rerun goes on after it, so nothing is
    captured twice.  Returns this run's events with the snapshot that showed each.
    """
    done = None
    if path_exists(spark, outbox_path):
        done = spark.read.schema("upto date").parquet(outbox_path).agg(F.max("upto")).first()[0]
    newest = max((d for t in (tables.erp_stock, tables.erp_products, tables.erp_prices, tables.web_categories)
                  if (d := t.agg(F.max("snapshot_date")).first()[0])), default=None)
    schema = f"{schemas.SYNC_OUTBOX}, snapshot_date date, upto date"
    columns = ["id", "snapshot_date", *schemas.OUTBOX_OUT_COLUMNS[1:7]]
    if newest is None or done is not None and newest <= done:
        return spark.createDataFrame([], schema).select(*columns)
    events = capture.missed_changes(tables.erp_stock, tables.erp_products, tables.erp_prices, tables.product_lines,
                                    tables.web_categories, done)
    ids = tables.sync_outbox.select("id")
    if done is not None:
        ids = ids.unionByName(spark.read.schema(schema).parquet(outbox_path).select("id"))
    # Within a snapshot any order will do; the item only spreads the rows over ranges.
    numbered = number_rows(events, ["snapshot_date", "codigo_item", "tipo"], last_id(spark, ids) + 1, "id").withColumn(
        "fecha_transaccion", F.lit(run_time).cast("timestamp_ntz"))
    _outbox_rows(numbered, "snapshot_date").write.mode("overwrite").parquet(f"{outbox_path}/upto={newest}")
    return spark.read.schema(schema).parquet(outbox_path).where(F.col("upto") == newest).select(*columns)


def known_ids(spark: SparkSession, outbox: DataFrame, outbox_path: str) -> DataFrame:
    """Ids of the outbox and of the rows appended at ``outbox_path`` so far."""
    ids = outbox.select("id")
    if path_exists(spark, f"{outbox_path}/_SUCCESS"):
        ids = ids.unionByName(appended_events(spark, outbox_path).select("id"))
    return ids


def last_id(spark: SparkSession, ids: DataFrame) -> int:
    return ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def appended_events(spark: SparkSession, outbox_path: str) -> DataFrame:
    """All outbox rows appended at ``outbox_path``."""
    return spark.read.schema(schemas.SYNC_OUTBOX).parquet(outbox_path)


def append_events(events: DataFrame, outbox_path: str) -> None:
    """Append outbox rows; columns the events lack are written as null."""
    _outbox_rows(events).write.mode("append").parquet(outbox_path)


def _outbox_rows(events: DataFrame, *more: str) -> DataFrame:
    cols = [(F.col(n) if n in events.columns else F.lit(None)).cast(t).alias(n)
            for n, t in schemas.columns(schemas.SYNC_OUTBOX)]
    return events.select(*cols, *more)

