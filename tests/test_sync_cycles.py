import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storebridge import jobs
from storebridge.config import SyncConfig
from storebridge.operators import outbox as OB
from storebridge.operators import sync as S
from storebridge.plans import sync_cycle
from storebridge.sources.tables import Tables

from intake_by_hand import classify, signature_ok, strict_json
from sync_by_hand import decode

SECRET = "wh-demo-secret-7Qx2"  # the secret that signs the sample deliveries


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_category_payloads_match_hand_reading(spark, sf001):
    t = Tables(spark, sf001)
    compacted = OB.compact_outbox(t.sync_outbox, 100).collect()
    want = {}
    for e in compacted:
        code = (e.codigo_item or "").strip()
        if e.tipo != 10 or not code.isdigit() or int(code) <= 0:
            continue
        _, f = decode(e.infojson)
        if f["descripcion"] is not None:
            want[e.id] = (int(code), f["descripcion"], f["woocommerce_id"])
    got = {r.id: (r.cod_cat_local, r.name, r.shop_id) for r in jobs.category_payloads(spark, sf001).collect()}
    assert got == want and got


def test_signatures_notes_and_sync_flags_match_hand_reading(spark, sf001):
    deliveries = {d["delivery_id"]: d for d in _rows(sf001, "webhook_deliveries")}
    got = {r.delivery_id: r.ok for r in jobs.verify_signatures(spark, sf001).collect()}
    assert got == {k: signature_ok(SECRET, d["body"], d["signature"]) for k, d in deliveries.items()}
    for r in jobs.order_notes(spark, sf001).collect():
        _, doc = strict_json(deliveries[r.delivery_id]["body"])
        meta = doc.get("meta_data") or []
        b = doc.get("billing") or {}

        def first(k, meta=meta):
            return next(((m.get("value") or "") for m in meta if m.get("key") == k), "")

        def s(k, b=b):
            return b.get(k) or ""

        assert r.observ == (f"VENTA ECOMMERCE - TIPO:{first('billing_comprobante')} - RUC: {first('billing_ruc')}"
                            f" - RazonSocial: {s('company')} - DNI: {first('billing_dni')}"
                            f" - NOMBRES: {s('first_name')} {s('last_name')}")
    accepted = set()
    for d in deliveries.values():
        ok, doc = strict_json(d["body"]) if d["body"] else (False, None)
        if classify(d, SECRET) == "accepted" and isinstance(doc, dict) and isinstance(doc.get("id"), int):
            accepted.add(doc["id"])
    ledger = {r["id_venta"] for r in _rows(sf001, "sync_outbox") if r["tipo"] == 3}
    flags = {r.order_id: r.synced for r in jobs.flag_synced(spark, sf001).collect()}
    assert flags == {o: o in ledger for o in accepted}
    new = {r.order_id for r in jobs.new_orders(spark, sf001).collect()}
    assert new == accepted - ledger


def test_default_cycle_acknowledges_updates_when_creating(spark, sf001):
    t = Tables(spark, sf001)
    plan = sync_cycle.plan_cycle(t.sync_outbox, t.shop_products, t.erp_products, t.erp_prices, SyncConfig())
    ev = plan.events.collect()
    has_cat = any(e.route == "category" and e.sent for e in ev)
    creates = [e for e in ev if e.action == "create"]
    if has_cat:
        assert not any(e.sent for e in ev if e.route == "product")
    elif creates:
        assert not any(e.sent for e in ev if e.action == "update")
        assert all(e.acknowledged for e in ev if e.route == "product")
        assert {e.sku for e in creates if e.sent} == {r.sku for r in plan.creates.collect()}
    removed = {r.id for r in plan.removed.collect()}
    assert {e.id for e in ev if e.acknowledged} <= removed


def test_safe_convergence_drains_the_outbox(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    report = sync_cycle.sync_convergence(spark, t, str(tmp_path / "state"),
                                         SyncConfig(safe=True, compact_limit=None), max_cycles=10).collect()
    assert report[-1].pending_after == 0
    assert all(r.acknowledged > 0 for r in report)
    state = sync_cycle.SyncState(spark, str(tmp_path / "state"), t.sync_outbox, t.shop_products,
                                 t.web_categories)
    shop_skus = {r.sku for r in state.shop().select("sku").collect()}
    created = {r.sku for r in S.match_shop(OB.compact_outbox(t.sync_outbox, None, by_store=True), t.shop_products)
               .filter("action = 'create'").collect()}
    erp = {r.coditm.strip() for r in t.erp_products.select("coditm").collect()}
    assert {s for s in created if s in erp} <= shop_skus


def test_a_category_cycle_works_out_no_product_requests(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    plan = sync_cycle.plan_cycle(t.sync_outbox, t.shop_products, t.erp_products, t.erp_prices,
                                 SyncConfig(safe=True, compact_limit=None), t.product_lines, t.web_categories, t.erp_stock,
                                 scratch=str(tmp_path))
    events = {(r.route, r.sent, r.acknowledged) for r in plan.events.collect()}
    assert ("category", True, True) in events and {e for e in events if e[0] == "product"} == {("product", False, False)}
    assert [spark.read.parquet(f"{tmp_path}/{kept}").count() for kept in ("shop", "creates", "patches")] == [0, 0, 0]
