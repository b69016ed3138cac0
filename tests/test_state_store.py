"""Streams that need RocksDB state run whatever the session's own state store is."""

from datetime import timedelta

import pytest

from storebridge import jobs
from storebridge.sources.tables import Tables

STORE = "spark.sql.streaming.stateStore.providerClass"
ON_HEAP = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.fixture
def heap_session(spark):
    """The session with Spark's own default store, as one that ``build_session`` did not make."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ON_HEAP)
    yield spark
    assert spark.conf.get(STORE) == ON_HEAP  # a stream leaves the session's settings alone
    spark.conf.set(STORE, before)


def test_order_stream_runs_with_state_on_the_heap_by_default(heap_session, sf0001):
    deliveries = Tables(heap_session, sf0001).webhook_deliveries
    got = [r.delivery_id for r in jobs.order_stream(heap_session, sf0001).collect()]
    assert sorted(got) == sorted(r.delivery_id for r in deliveries.select("delivery_id").distinct().collect())


def test_purge_runs_with_state_on_the_heap_by_default(heap_session, sf0001):
    purged = jobs.purge_confirmed(heap_session, sf0001).collect()
    pending = Tables(heap_session, sf0001).sync_outbox.where("fecha_actualizacion_stock is null").select("id").collect()
    assert purged and len({r.id for r in purged}) == len(purged) and {r.id for r in purged} <= {r.id for r in pending}


def test_order_stream_accepts_what_the_batch_intake_accepts(heap_session, sf001):
    def outcomes(job):
        return sorted((r.delivery_id, r.order_id or 0, r.outcome) for r in job(heap_session, sf001).collect())

    assert outcomes(jobs.order_stream) == outcomes(jobs.ingest_orders)


def test_purge_over_whole_tables_matches_a_reading_by_hand(heap_session, sf001):
    t = Tables(heap_session, sf001)
    sent = {}  # SKU -> {request: time sent}, for lists that the shop answered in full and in time
    for r in t.shop_replies.where("sync = 'cycle' and replied_at is not null").collect():
        for skus, echoed in ((r.sent_create, r.created), (r.sent_update, r.updated)):
            if skus and echoed is not None and len(skus) == len(echoed) and r.replied_at - r.sent_at <= timedelta(seconds=30):
                for sku in skus:
                    sent.setdefault((sku or "").strip(), {})[r.request_id] = r.sent_at
    sent.pop("", None)
    want = {}
    for e in t.sync_outbox.where("fecha_actualizacion_stock is null and tipo in (6, 8, 9)").collect():
        if able := {n for n, at in sent.get((e.codigo_item or "").strip(), {}).items() if e.fecha_transaccion <= at}:
            want[e.id] = able
    got = jobs.purge_confirmed(heap_session, sf001).collect()
    assert sorted(r.id for r in got) == sorted(want) and all(r.request_id in want[r.id] for r in got)
