"""Order intake as a stream of landed webhook deliveries.

The stream remembers every order and delivery it has seen, and starts out knowing the
orders of the ledger.  A micro-batch therefore reads neither the ledger nor what
earlier batches wrote, however long both have become.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import BooleanType, StructField, StructType

from storebridge.config import SyncConfig
from storebridge.operators import orders as O
from storebridge.plans import intake
from storebridge.session import materialize, rocksdb_state


def seen_orders() -> StatefulProcessor:
    """The stream's memory.  Spark also loads it in a worker that sees no files added to the
    session; a class made in here travels whole instead of being imported there."""
    class SeenOrders(StatefulProcessor):
        """Drops deliveries that came before and marks those whose order is known."""

        def init(self, handle) -> None:
            # An order has a handful of deliveries, so one value holds all there is to know.
            self.seen = handle.getValueState("seen", "known boolean, deliveries array<string>")

        def handleInitialState(self, key, initialState, timerValues) -> None:
            self.seen.update((True, []))

        def handleInputRows(self, key, rows, timerValues):
            known, earlier = self.seen.get() or (False, [])
            seen, accepted = set(earlier), known
            for row in rows:
                if row.delivery_id not in seen:
                    seen.add(row.delivery_id)
                    accepted = accepted or row.verdict == "accepted" and row.order_id is not None
                    yield Row(**{**row.asDict(), "known": known})
            if len(seen) > len(earlier):
                self.seen.update((accepted, sorted(seen)))

        def close(self) -> None:
            pass

    return SeenOrders()


def unseen_deliveries(deliveries: DataFrame, ledger: DataFrame, secret: str) -> DataFrame:
    """Streaming: prepared deliveries, each once, with ``known`` for those whose order is in
    ``ledger`` or came with an earlier micro-batch."""
    order = lambda c: F.concat(F.lit("order "), F.col(c).cast("string"))
    typed = O.typed_deliveries(deliveries, secret).withColumn(
        "key", F.coalesce(order("order_id"), F.concat(F.lit("delivery "), "delivery_id")))
    schema = StructType([*typed.schema, StructField("known", BooleanType())])
    first = ledger.select(order("order_id").alias("key")).groupBy("key")
    return typed.groupBy("key").transformWithState(seen_orders(), schema, "Append", "None", first)


def run_order_stream(spark: SparkSession, deliveries: DataFrame, tables, store_path: str, checkpoint: str,
                     cfg: SyncConfig, available_now: bool = True, every: str = "10 seconds"):
    """Run intake on each micro-batch of deliveries.

    An order accepted before is a duplicate however late it comes back.  Each
    micro-batch lands in one write as its own partition of the store; a retried
    batch replaces its earlier partition.  The checkpoint makes a restart resume without
    losing or repeating an order.  Orders that others add to the ledger after the
    stream's first start are not known to it.
    """
    last = {}  # the last quotation number, once this run knows it

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        if not last:
            used = tables.erp_proformas.select("negr")
            if (store := intake.read_store(spark, store_path)) is not None:
                used = used.unionByName(store.where(F.col("batch_id") != batch_id).select("negr"))
            last["negr"] = used.agg(F.coalesce(F.max("negr"), F.lit(0))).first()[0]
        rows = materialize(batch)
        known = rows.where("known and order_id is not null").select("order_id").distinct()
        result = intake.book(rows.drop("key", "known"), known, last["negr"], tables.erp_prices, tables.exchange_rates, cfg)
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        intake.write_batch(intake.nested_batch(result, stamp), store_path, batch_id)
        written = spark.read.parquet(f"{store_path}/batch_id={batch_id}")
        last["negr"] = max(last["negr"], written.agg(F.coalesce(F.max("negr"), F.lit(0))).first()[0])

    fresh = unseen_deliveries(deliveries, O.ledger_ids(tables.sync_outbox), cfg.secret)
    writer = fresh.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    with rocksdb_state(spark):
        return writer.start()
