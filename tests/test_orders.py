import base64
import hashlib
import hmac
import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from storebridge import schemas
from storebridge.config import SyncConfig
from storebridge.functions.crypto import hmac_sha256_base64
from storebridge.operators import orders as O
from storebridge.plans import intake
from storebridge.sources.tables import Tables, read_table

from intake_by_hand import intake as intake_by_hand, vat

SECRET = "wh-demo-secret-7Qx2"  # the secret that signs the sample deliveries
CFG = SyncConfig(secret=SECRET)


def test_hmac_matches_known_value(spark):
    # Test case 2 of RFC 4231.
    df = spark.createDataFrame([("what do ya want for nothing?",)], "body string")
    assert df.select(hmac_sha256_base64("Jefe", F.col("body"))).first()[0] == "W9zBRr9gdU5qBCQmCJV1x1oAPwidJzmDnexYuWTsOEM="


def test_long_secret_is_hashed_first(spark):
    key = "k" * 100  # made-up key longer than one hash block
    df = spark.createDataFrame([("body",)], "body string")
    want = base64.b64encode(hmac.new(key.encode(), b"body", hashlib.sha256).digest()).decode()
    assert df.select(hmac_sha256_base64(key, F.col("body"))).first()[0] == want


def test_intake_outcomes_match_hand_reading(spark, sf001):
    want, _ = intake_by_hand(sf001, SECRET)
    t = Tables(spark, sf001)
    res = intake.ingest(t.webhook_deliveries, t.sync_outbox, t.erp_prices, t.exchange_rates, t.erp_proformas, CFG)
    got = {r.delivery_id: (r.order_id, r.outcome, r.negr) for r in res.outcomes.collect()}
    assert len(got) == len(want)
    diffs = {k: (got[k], want[k]) for k in want if got.get(k) != want[k]}
    assert not diffs, list(diffs.items())[:5]
    assert Counter(v[1] for v in got.values())["new"] > 0


def test_headers_vat_law_and_values(spark, sf001):
    t = Tables(spark, sf001)
    res = intake.ingest(t.webhook_deliveries, t.sync_outbox, t.erp_prices, t.exchange_rates, t.erp_proformas, CFG)
    hs = res.headers.collect()
    assert hs
    for h in hs:
        assert h.vventa + h.vigv == h.pventa
        assert (h.vventa, h.vigv) == vat(h.pventa)
        assert h.codtda == "01" and h.status == " " and h.tasaigv == Decimal("18.00")
        assert h.observ.startswith("VENTA ECOMMERCE - TIPO:")
    negrs = sorted(h.negr for h in hs)
    assert negrs == list(range(negrs[0], negrs[0] + len(negrs)))


def test_lines_number_items_then_charged_shipping(spark, sf001):
    t = Tables(spark, sf001)
    res = intake.ingest(t.webhook_deliveries, t.sync_outbox, t.erp_prices, t.exchange_rates, t.erp_proformas, CFG)
    lines = res.lines.collect()
    by_order = {}
    for ln in lines:
        by_order.setdefault(ln.order_id, []).append(ln)
    for oid, ls in by_order.items():
        nos = sorted(x.line_no for x in ls)
        assert nos == list(range(1, len(nos) + 1))
        ship = [x for x in ls if x.status == ""]
        items = [x for x in ls if x.status == " "]
        assert all(x.line_no > max((i.line_no for i in items), default=0) for x in ship)
        assert all(x.coditm == "0" and x.unidad == "UND" and x.cantidad == 1 for x in ship)


def signed(spark, orders, secret="s3"):
    """Deliveries of the given order bodies, as the shop would sign them."""
    rows = []
    for n, (received, order) in enumerate(orders):
        body = json.dumps(order)
        signature = base64.b64encode(hmac.new(secret.encode(), body.encode(), hashlib.sha256).digest()).decode()
        rows.append((f"d{n}", "1", "order.created", "order", "created", signature, "application/json", body, received))
    return spark.createDataFrame(rows, schemas.WEBHOOK_DELIVERIES)


def test_a_collected_order_is_booked_once(spark):
    # Made up for the test: 4 hinges at 18.25 and 12 screws at 0.75 make 82.00, collected in the store.
    order = {"id": 904412, "status": "completed", "date_created": "2026-11-30T21:05:09", "total": "82.00",
             "billing": {"first_name": "Noor", "last_name": "Vega", "company": "Taller Vega"},
             "meta_data": [{"id": 8, "key": "billing_comprobante", "value": "FACTURA"},
                           {"id": 9, "key": "billing_ruc", "value": "20999999991"}],
             "line_items": [{"id": 61, "sku": "3301", "quantity": 4, "price": 18.25},
                            {"id": 62, "sku": " 3302", "quantity": 12, "price": 0.75}],
             "shipping_lines": [{"method_title": "Recogida en el local", "total": "0.00"}]}
    deliveries = signed(spark, [(datetime(2026, 12, 1, 2, 6), order), (datetime(2026, 12, 1, 9), order)])
    day = date(2026, 11, 30)
    prices = spark.createDataFrame([("3302", day, "CTO", 1, None)], schemas.ERP_PRICES)
    rates = spark.createDataFrame([(day, None, Decimal("3.4"))], schemas.EXCHANGE_RATES)
    res = intake.ingest(deliveries, spark.createDataFrame([], schemas.SYNC_OUTBOX), prices, rates,
                        spark.createDataFrame([(5000,)], "negr bigint"), SyncConfig(secret="s3"))
    assert sorted((r.delivery_id, r.outcome) for r in res.outcomes.collect()) == [("d0", "new"), ("d1", "duplicate")]
    h = res.headers.first()
    # 82.00 / 1.18 = 69.4915...; Lima is five hours behind UTC.
    assert (h.negr, h.vventa, h.vigv, h.pventa) == (5001, Decimal("69.49"), Decimal("12.51"), Decimal("82.00"))
    assert h.fecha == datetime(2026, 12, 1, 2, 5, 9)
    assert "TIPO:FACTURA" in h.observ and "RUC: 20999999991" in h.observ and "NOMBRES: Noor Vega" in h.observ
    lines = [(x.line_no, x.unidad, x.cantidad, x.pventatot) for x in res.lines.orderBy("line_no").collect()]
    assert lines == [(1, "UND", 4, Decimal("73.00")), (2, "CTO", 12, Decimal("9.00"))]
    assert (res.ledger.first().id_venta, res.ledger.first().ecommerce_status) == (904412, O.ORDER_STATUS_CODES["completed"])


def test_committed_orders_read_back_what_was_written(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    intake.run_intake(spark, t.webhook_deliveries, t, str(tmp_path / "store"), CFG, batch_id=0, run_time=None)
    res = intake.ingest(t.webhook_deliveries, t.sync_outbox, t.erp_prices, t.exchange_rates, t.erp_proformas, CFG)
    lines = Counter(r.order_id for r in res.lines.collect())
    status = {r.id_venta: r.ecommerce_status for r in res.ledger.collect()}
    want = {(h.order_id, h.negr, h.pventa, lines[h.order_id], status[h.order_id]) for h in res.headers.collect()}
    assert {tuple(r) for r in intake.committed_orders(spark.read.parquet(str(tmp_path / "store"))).collect()} == want and want


def test_rerun_writes_nothing_new(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    store = str(tmp_path / "store")
    first = intake.run_intake(spark, t.webhook_deliveries, t, store, CFG, batch_id=0, run_time=None)
    n_new = first.filter("outcome = 'new'").count()
    again = intake.run_intake(spark, t.webhook_deliveries, t, store, CFG, batch_id=1, run_time=None)
    assert again.count() == 0
    whole = spark.read.parquet(store)
    assert intake.headers_view(whole).count() == n_new
    assert intake.ledger_view(whole).count() == n_new


def test_classification_rules(spark):
    # Made-up deliveries: one per rule, signed with a test secret.

    def sig(b):
        return base64.b64encode(hmac.new(b"k", b.encode(), hashlib.sha256).digest()).decode()
    rows = [("a", None, "application/json", ""), ("b", "webhook_id=12", "application/x-www-form-urlencoded", ""),
            ("c", "webhook_id=x", "application/x-www-form-urlencoded", ""), ("d", "<html/>", "text/html", ""),
            ("e", '{"id":1}', "application/json", "bad"), ("f", '{"id":1', "application/json", None),
            ("g", '{"id":1}', "Application/JSON; charset=utf-8", None), ("h", '{"id":1} x', "application/json", None)]
    data = [(i, b, ct, sig(b) if s is None and b else s) for i, b, ct, s in rows]
    df = spark.createDataFrame(data, "delivery_id string, body string, content_type string, signature string") \
        .withColumn("received_at", F.current_timestamp().cast("timestamp_ntz"))
    got = {r.delivery_id: r.verdict for r in O.classify_deliveries(df, "k").collect()}
    assert got == {"a": "rejected", "b": "ping", "c": "rejected", "d": "rejected", "e": "rejected",
                   "f": "rejected", "g": "accepted", "h": "rejected"}


def test_pickup_lines_are_not_charged(spark):
    df = spark.createDataFrame(
        [("d", 1, [("Recogida en local", "0"), ("RECOGIDA EN TIENDA LOCAL", "0"), ("recogidalocal", "5"),
                   ("Envio", "abc"), ("Envio gratis", "0.00")])],
        "delivery_id string, order_id bigint, shipping_lines array<struct<method_title:string,total:string>>")
    got = [(r.pos, r.amount) for r in O.shipping_charge_lines(df).orderBy("pos").collect()]
    assert got == [(3, Decimal("5.00")), (4, None), (5, Decimal("0.00"))]


def test_billing_fields_first_exact_key(spark, sf001):
    parsed = O.parse_orders(O.prepare_deliveries(read_table(spark, sf001, "webhook_deliveries"), SECRET))
    _, docs = intake_by_hand(sf001, SECRET)
    for r in O.billing_fields(parsed).collect():
        meta = docs[r.delivery_id].get("meta_data") or []
        def first(k):
            for m in meta:
                if m.get("key") == k:
                    return m.get("value") or ""
            return ""
        assert (r.ruc, r.dni, r.comprobante) == (first("billing_ruc"), first("billing_dni"),
                                                 first("billing_comprobante"))


def test_intake_summary_counts_outcomes_per_day(spark, sf001):
    from storebridge import jobs
    want, _ = intake_by_hand(sf001, SECRET)
    rows = jobs.intake_summary(spark, sf001).collect()
    assert sum(r.deliveries for r in rows) == len(want)
    for outcome in ("new", "duplicate", "rejected", "ping"):
        assert sum(getattr(r, outcome) for r in rows) == sum(1 for v in want.values() if v[1] == outcome)


def test_ledger_rows_reach_the_outbox_once(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    store = str(tmp_path / "store")
    intake.run_intake(spark, t.webhook_deliveries, t, store, CFG, batch_id=0, run_time=None)
    committed = spark.read.parquet(store)
    out = str(tmp_path / "outbox")
    first = intake.append_ledger_to_outbox(committed, t.sync_outbox, out).collect()
    assert len(first) == intake.ledger_view(committed).count() > 0
    ids = sorted(r.id for r in first)
    last = t.sync_outbox.agg(F.max("id")).first()[0]
    assert ids == list(range(last + 1, last + 1 + len(ids)))
    grown = t.sync_outbox.unionByName(spark.read.parquet(out))
    assert intake.append_ledger_to_outbox(committed, grown, str(tmp_path / "again")).count() == 0


def test_intake_rejects_list_every_rejected_delivery(spark, sf001):
    from storebridge import jobs
    want, _ = intake_by_hand(sf001, SECRET)
    rows = jobs.intake_rejects(spark, sf001).collect()
    assert {r.delivery_id for r in rows} == {k for k, v in want.items() if v[1] == "rejected"}
    assert all(r.reason for r in rows)
