"""Outbox streams: the compacted view kept current, and sync cycles on a timer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.operators import outbox as OB
from storebridge.plans import sync_cycle

LATEST_COLUMNS = OB.COMPACT_COLUMNS
CYCLES_PER_BATCH = 10_000


def latest_event_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregation: the highest-id pending event per (SKU, type, operation).

    The state holds one row per group, so it grows with the number of
    distinct groups only, not with the events.
    """
    eligible = (events.filter(F.col("fecha_actualizacion_stock").isNull()
                              & F.col("tipo").isin(OB.SYNC_TYPES)
                              & F.col("codigo_item").isNotNull() & F.col("crud").isNotNull()))
    row = F.struct("id", "codigo_tienda", "stock", "infojson", "fecha_transaccion")
    return (eligible.groupBy(OB.item_key().alias("codigo_item"), "tipo", "crud")
            .agg(F.max(row).alias("r"))
            .select("r.id", "tipo", "crud", "codigo_item", "r.codigo_tienda", "r.stock", "r.infojson",
                    "r.fecha_transaccion"))


def run_latest_event_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None):
    """Keep the compacted view current: every micro-batch writes the groups it
    changed to its own partition of ``out_path`` (a retried batch replaces its
    partition), and the checkpoint lets a restart continue without losing or
    repeating events.  Returns the started query."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    writer = (latest_event_updates(events).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The current compacted view from the updates the stream wrote."""
    updates = spark.read.parquet(out_path)
    keys = ["codigo_item", "tipo", "crud"]
    best = updates.groupBy(*keys).agg(F.max(F.struct("id", "codigo_tienda", "stock", "infojson",
                                                     "fecha_transaccion")).alias("r"))
    return best.select("r.id", "tipo", "crud", "codigo_item", "r.codigo_tienda", "r.stock", "r.infojson",
                       "r.fecha_transaccion")


def run_outbox_stream(spark: SparkSession, events: DataFrame, tables, state: str, checkpoint: str,
                      cfg: SyncConfig = SyncConfig(), available_now: bool = True, every: str = "60 seconds"):
    """Run sync cycles per micro-batch of arriving outbox events until no cycle
    acknowledges anything more.

    Each batch works on the events left pending before it and those that arrived, and
    leaves what is still pending to the next one, so that its cost does not grow with
    all that was ever sent.  Everything is written under the number of the batch or of its
    cycles, which follow from it, so a batch that is run again replaces its first
    attempt.  Micro-batches run one after another, so cycles never overlap.
    """
    def left_by(batch_id: int) -> str:
        return f"{state}/pending-{batch_id % 2}"  # what the batch before the last one left is not needed again

    def cycle(batch: DataFrame, batch_id: int) -> None:
        OB.pending(batch).write.mode("overwrite").parquet(f"{state}/arrived")
        earlier = [left_by(batch_id - 1)] if batch_id else []
        pending = spark.read.schema(batch.schema).parquet(f"{state}/arrived", *earlier)
        st = sync_cycle.SyncState(spark, f"{state}/cycle-state", pending, tables.shop_products, _categories(tables),
                                  start=batch_id * CYCLES_PER_BATCH)
        drain(st)
        st.outbox().write.mode("overwrite").parquet(left_by(batch_id))
        st.fold((batch_id + 1) * CYCLES_PER_BATCH)

    def drain(st: sync_cycle.SyncState) -> None:
        dims = dict(lines=tables.product_lines, categories=tables.web_categories, stock=tables.erp_stock) \
            if cfg.safe else {}
        for number in range(st.start + 1, st.start + CYCLES_PER_BATCH):
            plan = sync_cycle.plan_cycle(st.outbox(), st.shop(), tables.erp_products, tables.erp_prices, cfg,
                                         scratch=f"{state}/plan", **dims)
            plan.events.write.mode("overwrite").parquet(f"{state}/cycles/cycle={number}")
            if plan.events.where("acknowledged").isEmpty():
                return
            st.apply(plan)
            if OB.route_events(st.outbox()).isEmpty():
                return
        raise RuntimeError(f"events are still pending after {CYCLES_PER_BATCH} cycles")

    writer = events.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _categories(tables) -> DataFrame:
    from storebridge.operators.snapshots import current_categories
    return current_categories(tables.web_categories)
