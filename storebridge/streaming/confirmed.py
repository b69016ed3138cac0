"""Purging outbox events only once the shop has confirmed the request that sent them.

Requests and events arrive in any order.  Every micro-batch leaves to the next one the
newest confirmed request of each SKU and the events that still wait for one, so its cost
follows what is pending, not all that ever arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.functions.text import sku_key
from storebridge.operators import outbox as OB
from storebridge.session import path_exists

# Of several requests that confirm an event, the stream names the newest.
PURGE_CONFIRMED_SQL = """
WITH lists AS (SELECT request_id, sent_at, replied_at, sent_create AS sent, created AS echoed FROM shop_replies WHERE sync = 'cycle'
               UNION ALL SELECT request_id, sent_at, replied_at, sent_update, updated FROM shop_replies WHERE sync = 'cycle'),
     skus AS (SELECT request_id, sent_at, trim(unnest(sent)) AS sku FROM lists
              WHERE len(sent) > 0 AND len(sent) = len(echoed) AND replied_at <= sent_at + INTERVAL 30 SECONDS),
     newest AS (SELECT sku, max_by(request_id, (sent_at, request_id)) AS request_id, max(sent_at) AS sent_at
                FROM skus WHERE sku <> '' GROUP BY sku)
SELECT e.id, n.request_id FROM sync_outbox e JOIN newest n ON trim(e.codigo_item) = n.sku
WHERE e.fecha_actualizacion_stock IS NULL AND e.tipo IN (6, 8, 9) AND e.fecha_transaccion <= n.sent_at
"""


def confirmed_skus(replies: DataFrame, within: str = "30 seconds") -> DataFrame:
    """The SKUs of every list that the shop answered in full and in time: ``sku``,
    ``request_id`` and ``sent_at``.

    A request sends one list of products to create and one to update.  Each is confirmed by
    itself when the reply lists as many results, refused products included, no later
    than ``within`` after it was sent.  Nothing sent confirms nothing.
    """
    in_time = F.col("replied_at") <= F.col("sent_at") + F.expr(f"INTERVAL {within}")

    def of(sent: str, echoed: str):
        full = in_time & (F.size(sent) > 0) & (F.size(sent) == F.size(echoed))
        return F.when(full, F.col(sent)).otherwise(F.array().cast("array<string>"))

    skus = F.array_distinct(F.transform(F.concat(of("sent_create", "created"), of("sent_update", "updated")), sku_key))
    return (replies.where(F.col("sync") == "cycle").select(F.explode(skus).alias("sku"), "request_id", "sent_at")
            .where(F.col("sku").isNotNull()))


def arrivals(events: DataFrame, replies: DataFrame, within: str = "30 seconds") -> DataFrame:
    """Streaming: pending product events (``id``) and confirmed requests (``request_id``), a row
    for each SKU they name, with the time of the event or the request in ``at``."""
    none = F.lit(None).cast("long")
    waiting = OB.pending(events).where(F.col("tipo").isin(OB.PRODUCT_TYPES)).select(
        sku_key("codigo_item").alias("sku"), F.col("fecha_transaccion").alias("at"), "id",
        none.alias("request_id")).where(F.col("sku").isNotNull())
    answered = confirmed_skus(replies, within).select("sku", F.col("sent_at").alias("at"), none.alias("id"), "request_id")
    return waiting.unionByName(answered)


def newest_requests(rows: DataFrame) -> DataFrame:
    """The newest confirmed request of each SKU among ``arrivals``."""
    newest = rows.where(F.col("id").isNull()).groupBy("sku").agg(F.max(F.struct("at", "request_id")).alias("newest"))
    return newest.select("sku", F.col("newest.at").alias("sent_at"), F.col("newest.request_id").alias("confirmed_by"))


def run_confirmed_purge(events: DataFrame, replies: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        every: str = "30 seconds"):
    """Write the events to purge at ``path`` as they are confirmed.  What a micro-batch purges
    and what it leaves waiting are written under its number, which a retry replaces, so that
    a restart neither loses nor repeats a purge.  Returns the started query."""
    def left_by(batch_id: int) -> str:
        return f"{path}-waiting/{batch_id % 2}"  # what the batch before the last one left is not needed again

    def purge(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(batch.schema).parquet(left_by(batch_id - 1)))
        newest = newest_requests(rows)
        waiting = rows.where(F.col("id").isNotNull()).join(newest, "sku", "left")
        confirmed = F.coalesce(F.col("at") <= F.col("sent_at"), F.lit(False))
        (waiting.where(confirmed).select("id", F.col("confirmed_by").alias("request_id"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
        (waiting.where(~confirmed).select(*rows.columns)
         .unionByName(newest.select("sku", F.col("sent_at").alias("at"), F.lit(None).cast("long").alias("id"),
                                    F.col("confirmed_by").alias("request_id")))
         .write.mode("overwrite").parquet(left_by(batch_id)))

    writer = arrivals(events, replies).writeStream.foreachBatch(purge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def purged_events(spark: SparkSession, path: str) -> DataFrame:
    """The events confirmed so far, each with the request that confirmed it."""
    schema = "id long, request_id long"
    if not path_exists(spark, path):  # nothing has arrived yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select("id", "request_id")
