"""Events are purged only when the shop confirmed their request.  All requests and
replies here are made up."""

from datetime import datetime, timedelta

from storebridge import schemas
from storebridge.streaming.confirmed import purged_events, run_confirmed_purge
from storebridge.streaming.sources import landed_stream

NOON = datetime(2026, 6, 1, 12)


def at(minutes, seconds=0):
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def event(n, sku, minutes, tipo=8, done=None):
    return n, tipo, "U", at(minutes), sku, "01", None, None, None, None, None, done


def reply(n, minutes, sent, echoed, after=5, update=(), updated=(), sync="cycle"):
    listed = lambda skus: None if skus is None else [(k, s) for k, s in enumerate(skus)]
    return (n, sync, at(minutes), None if after is None else at(minutes, after), list(sent), list(update), listed(echoed),
            listed(updated))


def run(spark, folder):
    stream = lambda name: landed_stream(spark, f"{folder}/{name}", name)
    run_confirmed_purge(stream("sync_outbox"), stream("shop_replies"), f"{folder}/purged", f"{folder}/checkpoint").awaitTermination()
    return sorted(map(tuple, purged_events(spark, f"{folder}/purged").collect()))


def land(spark, folder, events, replies):
    spark.createDataFrame(events, schemas.SYNC_OUTBOX).write.mode("append").parquet(f"{folder}/sync_outbox")
    spark.createDataFrame(replies, schemas.SHOP_REPLIES).write.mode("append").parquet(f"{folder}/shop_replies")


def test_short_late_and_missing_replies_leave_events_pending(spark, tmp_path):
    events = [event(1, "A ", 0), event(2, "A", 9), event(3, "B", 0), event(4, "C", 0), event(5, "D", 0), event(6, "E", 0),
              event(7, "F", 0), event(8, " ", 0), event(9, None, 0), event(10, "A", 0, tipo=10), event(11, "A", 0, done=NOON),
              event(12, "G", 0)]
    replies = [reply(1, 5, [" A"], [None]),  # a refused product counts as answered
               reply(2, 5, ["B", "X"], ["B"]), reply(3, 5, ["C"], ["C"], after=31), reply(4, 5, ["D"], None, after=None),
               reply(5, 5, ["F"], [], update=["E"], updated=["E"]), reply(6, 5, [" ", None], [" ", None]),
               reply(7, 5, ["G"], ["G"], sync="full")]
    land(spark, tmp_path, events, replies)
    first = run(spark, tmp_path)
    assert first == [(1, 1), (6, 5)]

    # A resend confirms the rest, once, after a restart; an event newer than its request stays.
    land(spark, tmp_path, [event(20, "B", 7), event(21, "A", 4), event(22, "B", 30)],
         [reply(10, 20, ["B", "C", "D"], ["B", "C", "D"]), reply(11, 6, ["B"], ["B"])])
    assert run(spark, tmp_path) == sorted([*first, (3, 10), (4, 10), (5, 10), (20, 10), (21, 1)])
    assert run(spark, tmp_path) == sorted([*first, (3, 10), (4, 10), (5, 10), (20, 10), (21, 1)])
