"""Compaction and purges on generated outboxes against a plain-Python version."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storebridge.operators import outbox as OB

SCHEMA = ("id bigint, tipo tinyint, crud string, fecha_transaccion timestamp_ntz, codigo_item string, "
          "codigo_tienda string, stock decimal(15,4), infojson string, id_venta bigint, id_proforma bigint, "
          "ecommerce_status tinyint, fecha_actualizacion_stock timestamp_ntz")
T0 = datetime(2026, 1, 1)

event = st.tuples(
    st.sampled_from([1, 3, 6, 8, 9, 10]),
    st.sampled_from(["C", "I", "U", None]),
    st.sampled_from(["10007", "10007 ", "10008", " 10009", "", None]),
    st.sampled_from(["01", "02", None]),
    st.booleans(),
)


def rows_of(events):
    return [(i + 1, tipo, crud, T0, item, store, None, None, None, None, None, (T0 if applied else None))
            for i, (tipo, crud, item, store, applied) in enumerate(events)]


def compact_by_hand(rows, limit, by_store):
    best = {}
    for r in rows:
        (rid, tipo, crud, _, item, store, *_rest, applied) = r
        if applied is not None or tipo not in (6, 8, 9, 10) or item is None or crud is None:
            continue
        key = (item.rstrip(" "), tipo, crud) + ((store,) if by_store else ())
        if key not in best or rid > best[key]:
            best[key] = rid
    kept = sorted(best.values())
    return kept[:limit] if limit is not None else kept


def purge_by_hand(rows, acked):
    fam = [r for r in rows if r[1] in (6, 8, 9)]
    ack = [r for r in rows if r[0] in acked and r[1] in (6, 8, 9)]
    skus = {r[4].rstrip(" ") for r in ack}
    cruds = {r[2] for r in ack}
    similar = {r[0] for r in fam if r[4] is not None and r[4].rstrip(" ") in skus and r[2] in cruds}
    return {r[0] for r in ack} | similar


def bounded_by_hand(rows, acked):
    ack = [r for r in rows if r[0] in acked and r[1] in (6, 8, 9)]
    out = set()
    for r in rows:
        if r[1] not in (6, 8, 9) or r[4] is None:
            continue
        for a in ack:
            if (r[4].rstrip(" "), r[1], r[2], r[5]) == (a[4].rstrip(" "), a[1], a[2], a[5]) and r[0] <= a[0]:
                out.add(r[0])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25), st.sampled_from([3, 100, None]))
def test_compaction_and_purges_match_hand_versions(spark, events, limit):
    rows = rows_of(events)
    df = spark.createDataFrame(rows, SCHEMA)
    for by_store in (False, True):
        got = sorted(r.id for r in OB.compact_outbox(df, limit, by_store=by_store).collect())
        assert got == compact_by_hand(rows, limit, by_store)
    acked = OB.compact_outbox(df, limit)
    assert {r.id for r in OB.purge_outbox(df, acked).collect()} == \
        purge_by_hand(rows, set(compact_by_hand(rows, limit, False)))
    acked_store = OB.compact_outbox(df, limit, by_store=True)
    assert {r.id for r in OB.purge_outbox_bounded(df, acked_store).collect()} == \
        bounded_by_hand(rows, set(compact_by_hand(rows, limit, True)))
