import csv
import glob
import json
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from storebridge import jobs
from storebridge.operators import outbox as OB
from storebridge.operators import pricing, reports
from storebridge.operators import sync as S
from storebridge.sources.shop import scan_shop
from storebridge.sources.tables import Tables, read_table

from intake_by_hand import PLAIN_DECIMAL, strict_json
from sync_by_hand import decode

SECRET = "wh-demo-secret-7Qx2"  # the secret that signs the sample deliveries


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _current(rows):
    latest = max(r["snapshot_date"] for r in rows)
    return [r for r in rows if r["snapshot_date"] == latest]


def test_set_ean_matches_hand_reading(spark, sf001):
    prods = {r["coditm"].strip(): r for r in _current(_rows(sf001, "erp_products"))}
    want = {}
    for s in _rows(sf001, "shop_products"):
        sku = (s["sku"] or "").strip()
        if sku not in prods:
            continue
        ean = (prods[sku]["codean"] or "").strip()
        meta = [dict(m) for m in s["meta_data"]]
        hit = next((i for i, m in enumerate(meta) if m["key"] == "_alg_ean"), None)
        if hit is None:
            meta.append({"id": 269384, "key": "_alg_ean", "value": ean})
        else:
            meta[hit]["value"] = ean
        want[s["id"]] = [(m["id"], m["key"], m["value"]) for m in meta]
    got = {r.id: [tuple(m) for m in r.meta_data] for r in jobs.set_ean(spark, sf001).collect()}
    assert got == want


def test_backfill_matches_hand_reading(spark, sf001):
    t = Tables(spark, sf001)
    compacted = OB.compact_outbox(t.sync_outbox, 100).checkpoint()
    firsts = {r.sku: r.id for r in S.first_create_per_sku(S.match_shop(compacted, t.shop_products)).collect()}
    events = {r.id: r for r in compacted.collect()}
    prods = {r["coditm"].strip(): r for r in _current(_rows(sf001, "erp_products"))}
    best = {r.coditm: r.precio for r in pricing.best_price_backfill(t.erp_prices, t.erp_products).collect()}
    got = {r.sku: r for r in S.backfill_products(compacted, t.shop_products, t.erp_products, t.erp_prices).collect()}
    assert set(got) == set(firsts)
    for sku, eid in firsts.items():
        _, f = decode(events[eid].infojson)
        if f["descripcion"] is None:
            p = prods.get(sku, {})
            def strip(v):
                return v.strip() if v is not None else None

            name, unit, ean, smin = strip(p.get("desitm")), strip(p.get("unidad")), strip(p.get("codean")), p.get("stockmin")
            precio, cat = best.get(sku), None
        else:
            name, unit, ean, smin = f["descripcion"], f["unidad"], f["codean"], f["stockmin"]
            precio = f["precio"] if events[eid].tipo == 9 else None
            cat = f["woocommerce_id_cat"]
        price = precio if precio is not None else Decimal(0)
        g = got[sku]
        assert g.id == eid
        assert g.name == (name if name is not None else "Producto " + sku)
        assert g.regular_price == price and g.status == ("pending" if price == 0 else "publish")
        assert g.short_description == (unit or "") and g.ean == (ean or "")
        assert g.low_stock_amount == (None if smin in (None, 0) else smin)
        assert g.category_id == (None if cat in (None, 0) else cat)
        assert g.stock_quantity == 0


def test_parsed_fields_match_hand_reading(spark, sf001):
    parsed = {r.delivery_id: r for r in jobs.parse_orders(spark, sf001).collect()}
    times = {r.delivery_id: r for r in jobs.order_times(spark, sf001).collect()}
    assert parsed
    bodies = {d["delivery_id"]: d["body"] for d in _rows(sf001, "webhook_deliveries")}
    for did, r in parsed.items():
        _, doc = strict_json(bodies[did])
        assert r.order_id == doc.get("id") and r.status == doc.get("status")
        t = doc.get("total")
        assert r.total == (Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
                           if isinstance(t, str) and PLAIN_DECIMAL.match(t) else None)
        items = doc.get("line_items") or []
        assert len(r.line_items) == len(items)
        for li, want in zip(r.line_items, items):
            q, p = want.get("quantity"), want.get("price")
            assert li.sku == want.get("sku")
            assert li.quantity == (Decimal(str(q)) if isinstance(q, (int, float)) and not isinstance(q, bool) else None)
            assert li.price == (Decimal(str(p)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
                                if isinstance(p, (int, float)) and not isinstance(p, bool) else None)
        dc = doc.get("date_created")
        try:
            local = datetime.strptime(dc, "%Y-%m-%dT%H:%M:%S") if isinstance(dc, str) and len(dc) == 19 else None
        except ValueError:
            local = None
        assert r.date_created == local
        if local is not None:
            # America/Lima keeps UTC-5 all year in the sample period.
            assert times[did].utc == local + timedelta(hours=5)


def test_in_stock_csv_is_sorted_and_headerless(spark, sf001, tmp_path):
    rows = reports.in_stock(read_table(spark, sf001, "erp_stock"), "01")
    path = reports.write_csv_export(rows, str(tmp_path / "export"))
    lines = []
    for f in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(f, newline="") as fh:
            lines += [r[0] for r in csv.reader(fh)]
    assert lines == [r.coditm for r in rows.collect()]
    assert lines == sorted(lines, key=int) and lines



def test_in_stock_csv_spans_parts_in_range_order(spark, sf001, tmp_path):
    """Each range of the sort lands in its own part file; name order is SKU order."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = reports.in_stock(read_table(spark, sf001, "erp_stock"), "01")
        path = reports.write_csv_export(rows, str(tmp_path / "export"))
        files = sorted(glob.glob(f"{path}/part-*.csv"))
        lines = []
        for f in files:
            with open(f, newline="") as fh:
                lines += [r[0] for r in csv.reader(fh)]
        assert len(files) > 1
        assert lines == sorted(lines, key=int) == [r.coditm for r in rows.collect()]
    finally:
        spark.conf.set(key, before)

def test_scan_shop_reads_pages_with_fixed_schema(spark, tmp_path):
    # Made-up landed category page with one record that does not fit the schema.
    page = tmp_path / "categories.json"
    page.write_text("\n".join([json.dumps({"id": 101, "name": "Pinturas", "slug": "pinturas", "parent": 0, "count": 4}),
                               json.dumps({"id": "x", "name": "Bad"}), "{not json"]))
    df = scan_shop(spark, str(page), "categories").collect()
    assert df[0].id == 101 and df[0].name == "Pinturas" and df[0]._corrupt_record is None
    assert all(r._corrupt_record is not None for r in df[1:])
