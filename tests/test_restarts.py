"""Stops and restarts: a resumed run must neither lose nor repeat work."""

import json
import os

import pyarrow.parquet as pq

from storebridge import jobs
from storebridge.config import SyncConfig
from storebridge.operators import outbox as OB
from storebridge.plans import full_sync, intake
from storebridge.sources.tables import Tables
from storebridge.streaming import orders as stream_orders
from storebridge.streaming import outbox as stream_outbox
from storebridge.streaming.sources import landed_stream

SECRET = "wh-demo-secret-7Qx2"  # the secret that signs the sample deliveries


def land_in_parts(folder, name, target, order_by, parts):
    """Copy a table into ``parts`` files in ``order_by`` order, returning their paths."""
    table = pq.read_table(f"{folder}/{name}.parquet").sort_by(order_by)
    size = -(-table.num_rows // parts)
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_full_sync_resumes_without_repeats(spark, sf001, tmp_path):
    catalog = jobs.full_catalog(spark, sf001).checkpoint()
    state = str(tmp_path / "state")
    assert full_sync.run_full_sync(spark, catalog, state, size=50, requests_per_step=3, max_steps=2) == 2
    half = full_sync.sent_skus(spark, state).count()
    assert 0 < half < catalog.count()
    progress = full_sync.sync_progress(full_sync.progress_table(catalog, full_sync.sent_skus(spark, state))).first()
    assert progress.done == half
    full_sync.run_full_sync(spark, catalog, state, size=50, requests_per_step=3)
    sent = full_sync.sent_skus(spark, state).collect()
    skus = [r.sku for r in sent]
    assert len(skus) == len(set(skus)) == catalog.count()
    assert full_sync.run_full_sync(spark, catalog, state, size=50) == 0
    docs = spark.read.text(f"{state}/requests").collect()
    for d in docs:
        body = json.loads(d.value)
        assert set(body) == {"request_no", "skus", "create", "update"} and 0 < len(body["create"]) + len(body["update"]) <= 50
        assert all("id" in u for u in body["update"]) and all("id" not in c for c in body["create"])
    resumed = full_sync.sent_catalog(spark, catalog, state).drop("request_no")
    assert sorted(resumed.collect()) == sorted(catalog.collect())


def test_order_stream_restart_equals_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    cfg = SyncConfig(secret=SECRET)
    landing = str(tmp_path / "landing")
    staged = land_in_parts(sf001, "webhook_deliveries", str(tmp_path / "parts"), "received_at", 4)
    os.makedirs(landing)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")

    def run():
        src = landed_stream(spark, landing, "webhook_deliveries", max_files_per_trigger=1)
        stream_orders.run_order_stream(spark, src, t, store, ckpt, cfg).awaitTermination()

    for p in staged[:2]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    run()
    for p in staged[2:]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    run()
    got = intake.outcomes_view(spark.read.parquet(store)).collect()
    want = intake.ingest(t.webhook_deliveries, t.sync_outbox, t.erp_prices, t.exchange_rates, t.erp_proformas,
                         cfg).outcomes.collect()
    def strip(rows):
        return sorted((r.delivery_id, r.order_id, r.outcome) for r in rows)

    assert strip(got) == strip(want)
    negrs = sorted(r.negr for r in got if r.outcome == "new")
    assert negrs == sorted(r.negr for r in want if r.outcome == "new")
    store_df = spark.read.parquet(store)
    assert store_df.select("batch_id").distinct().count() == 4
    assert intake.headers_view(store_df).count() == intake.ledger_view(store_df).count() == len(negrs)


def test_latest_event_stream_restart_equals_compaction(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    staged = land_in_parts(sf001, "sync_outbox", str(tmp_path / "parts"), "id", 5)
    os.makedirs(landing)
    out, ckpt = str(tmp_path / "view"), str(tmp_path / "ckpt")

    def run():
        src = landed_stream(spark, landing, "sync_outbox", max_files_per_trigger=2)
        stream_outbox.run_latest_event_stream(src, out, ckpt).awaitTermination()

    for p in staged[:3]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    run()
    for p in staged[3:]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    run()
    got = sorted(stream_outbox.latest_events(spark, out).collect())
    want = sorted(OB.compact_outbox(Tables(spark, sf001).sync_outbox, None).collect())
    assert got == want
