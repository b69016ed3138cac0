"""The outbox stream drains what arrives, and a repeated batch changes nothing."""

import os

from pyspark.sql import functions as F

from storebridge.config import SyncConfig
from storebridge.operators import outbox as OB
from storebridge.plans.sync_cycle import SyncState
from storebridge.sources.tables import Tables
from storebridge.streaming.outbox import run_outbox_stream
from storebridge.streaming.sources import landed_stream

CONFIG = SyncConfig(safe=True, compact_limit=None)


def test_stream_drains_and_survives_a_repeated_batch(spark, sf0001, tmp_path):
    t, state, checkpoint = Tables(spark, sf0001), f"{tmp_path}/state", f"{tmp_path}/checkpoint"

    def run():
        events = landed_stream(spark, sf0001, "sync_outbox", files="sync_outbox.parquet")
        run_outbox_stream(spark, events, t, state, checkpoint, SyncConfig(safe=True, compact_limit=None)).awaitTermination()
        kept = SyncState(spark, f"{state}/cycle-state", t.sync_outbox, t.shop_products, t.web_categories)
        cycles = spark.read.parquet(f"{state}/cycles")
        return (OB.route_events(kept.outbox()).count(), kept.shop().count(),
                sorted(map(tuple, cycles.groupBy("cycle").agg(F.count("*"), F.count_if("sent")).collect())))

    first = run()
    assert first[0] == 0 and any(sent for _, _, sent in first[2])
    # As after a crash before the batch was marked as done.
    for name in os.listdir(f"{checkpoint}/commits"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run() == first


def test_a_later_batch_reads_only_what_is_pending(spark, sf0001, tmp_path):
    t, state = Tables(spark, sf0001), f"{tmp_path}/state"
    last = t.sync_outbox.agg(F.max("id")).first()[0]
    for part in range(3):
        (t.sync_outbox.where((F.floor(3 * F.col("id") / (last + 1)) == part)).coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/sync_outbox"))
        events = landed_stream(spark, f"{tmp_path}/sync_outbox", "sync_outbox")
        run_outbox_stream(spark, events, t, state, f"{tmp_path}/checkpoint", CONFIG).awaitTermination()
        # Only events without a usable key stay; they were never sent.
        left = spark.read.parquet(f"{state}/pending-{part % 2}")
        assert OB.route_events(left).count() == 0
    arrived = OB.pending(t.sync_outbox)
    assert left.count() == arrived.count() - arrived.join(OB.route_events(arrived), "id", "left_semi").count()
    kept = SyncState(spark, f"{state}/cycle-state", t.sync_outbox, t.shop_products, t.web_categories)
    new = SyncState(spark, f"{state}/cycle-state", left, t.shop_products, t.web_categories, start=30_000)
    assert sorted(kept.shop().collect(), key=repr) == sorted(new.shop().collect(), key=repr)
