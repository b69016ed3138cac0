import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from storebridge.operators import capture as C
from storebridge.plans import capture as capture_plan
from storebridge.sources.tables import Tables

D1, D2 = date(2026, 12, 30), date(2026, 12, 31)


def stock_df(spark, rows):
    return spark.createDataFrame(rows, "codtda string, coditm string, snapshot_date date, stock decimal(15,4)")


def test_stock_null_transitions(spark):
    # Made-up snapshots: every NULL transition, a repeat, a new key and a padded key.
    before = [("01", "1", D1, None), ("01", "2", D1, Decimal(5)), ("01", "3", D1, None), ("01", "4", D1, Decimal(5)),
              ("01", "5", D1, Decimal(5))]
    after = [("01", "1", D2, None), ("01", "2", D2, None), ("01", "3", D2, Decimal(1)), ("01", "4 ", D2, Decimal("5.0")),
             ("01", "5", D2, Decimal(6)), ("02", "5", D2, Decimal(1)), (" 01", "6", D2, None)]
    df = stock_df(spark, before + after)
    ups = {(r.codigo_item, r.codigo_tienda): r.stock for r in C.stock_updates(df).collect()}
    assert ups == {("1", "01"): None, ("3", "01"): Decimal(1), ("5", "01"): Decimal(6)}
    ins = {(r.codigo_item, r.codigo_tienda): r.stock for r in C.stock_inserts(df).collect()}
    assert ins == {("5", "02"): Decimal(1), ("6", "01"): None}


def products_df(spark, rows):
    return spark.createDataFrame(rows, "coditm string, snapshot_date date, desitm string, unidad string, codean string, "
                                       "codmar string, codlin string, stockmin decimal(15,4), activo int, "
                                       "costoact decimal(18,2), ubicacion string")


def test_product_changes(spark):
    # Made-up products: minimum set to 11 twice, a new product with name and unit only, a quote and newline.
    base = ("UND", "1", "M1", "L1", Decimal(1), 1, Decimal(1), "A")
    before = [("100", D1, "Tubo", *base), ("101", D1, "Codo", *base), ("102", D1, "Llave", *base)]
    after = [("100", D2, "Tubo", "UND", "1", "M1", "L1", Decimal(11), 1, Decimal(1), "A"),
             ("101  ", D2, "Codo  ", *base),
             ("102", D2, 'Llave "18"\nx', *base),
             ("103", D2, "Nuevo", "KG", None, "M1", None, None, None, None, None)]
    prods = products_df(spark, before + after)
    lines = spark.createDataFrame([("L1", 7)], "codlin string, codcat int")
    cats = spark.createDataFrame([(7, D2, "Cat", 1, 107)], "codcat int, snapshot_date date, descat string, activo int, "
                                                            "woocommerce_id int")
    ups = {r.codigo_item: r for r in C.product_updates(prods, lines, cats).collect()}
    assert set(ups) == {"100", "102"}
    assert ups["100"].stockmin == Decimal(11) and ups["100"].woocommerce_id_cat == 107
    assert ups["102"].descripcion == 'Llave "18"\nx'
    ins = C.product_inserts(prods, lines, cats).collect()
    assert [(r.codigo_item, r.crud, r.categoria, r.activo, r.codean) for r in ins] == [("103", "C", None, 0, "")]
    same_again = products_df(spark, [(*r[:1], D1, *r[2:]) for r in after[:1]] + after[:1])
    assert C.product_updates(same_again, lines, cats).count() == 0


def test_encoded_payload_round_trips(spark, sf001):
    t = Tables(spark, sf001)
    enc = {r.coditm: json.loads(r.infojson, parse_float=Decimal)
           for r in C.encode_payloads(t.erp_products, t.product_lines, t.web_categories).collect()}
    from storebridge.operators.snapshots import current_products
    payload = C.product_payload(current_products(t.erp_products), t.product_lines, t.web_categories).collect()
    assert len(enc) == len(payload)
    for p in payload:
        e = enc[p.codigo_item]
        assert list(e) == ["descripcion", "unidad", "categoria", "woocommerce_id_cat", "stockmin", "activo", "codean"]
        for k in e:
            v = getattr(p, k)
            assert (e[k] is None and v is None) or e[k] == v


def test_capture_appends_consecutive_ids_and_valid_json(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    last = t.sync_outbox.agg(F.max("id")).first()[0]
    run = datetime(2027, 1, 1, 12, 0, 0)
    out = capture_plan.capture_and_append(spark, t, str(tmp_path / "outbox"), run).collect()
    parts = sum(df.count() for df in (
        C.stock_inserts(t.erp_stock), C.stock_updates(t.erp_stock),
        C.product_inserts(t.erp_products, t.product_lines, t.web_categories),
        C.product_updates(t.erp_products, t.product_lines, t.web_categories),
        C.price_inserts(t.erp_prices, t.erp_products), C.price_updates(t.erp_prices, t.erp_products),
        C.category_changes(t.web_categories)))
    assert len(out) == parts
    assert sorted(r.id for r in out) == list(range(last + 1, last + 1 + parts))
    for r in out:
        assert r.fecha_transaccion == run and r.fecha_actualizacion_stock is None
        if r.tipo == 8:
            assert r.infojson is None and r.codigo_tienda is not None
        else:
            doc = json.loads(r.infojson)
            assert isinstance(doc, dict) and r.stock is None and r.codigo_tienda is None
            keys = {6: C.PRODUCT_EVENT_COLUMNS[3:], 9: ["precio", "unidad"],
                    10: ["descripcion", "woocommerce_id", "activo"]}[r.tipo]
            assert list(doc) == keys


def test_price_events_use_best_price(spark):
    # Made-up prices: one unit's price changes, the event carries the SKU's best unit.
    prods = products_df(spark, [("200", D1, "A", "UND", None, "M", None, None, 1, None, None),
                                ("200", D2, "A", "UND", None, "M", None, None, 1, None, None)])
    prices = spark.createDataFrame(
        [("200", D1, "UND", 1, Decimal(10)), ("200", D1, "CJA", 2, Decimal(90)),
         ("200", D2, "UND", 1, Decimal(10)), ("200", D2, "CJA", 2, Decimal(95)), ("200", D2, "BLS", 3, None)],
        "coditm string, snapshot_date date, unidadvta string, tipounidad int, pventa decimal(18,2)")
    ups = [(r.unidadvta, r.precio, r.unidad) for r in C.price_updates(prices, prods).collect()]
    assert ups == [("CJA", Decimal(10), "UND")]
    ins = [(r.unidadvta, r.crud, r.precio, r.unidad) for r in C.price_inserts(prices, prods).collect()]
    assert ins == [("BLS", "I", Decimal(10), "UND")]


def test_category_changes(spark):
    # Made-up categories: a deactivation, a rename with trailing blanks only, a real rename, a new one.
    rows = [(1, D1, "A", 1, 10), (2, D1, "B", 1, 20), (3, D1, "C", 1, None),
            (1, D2, "A", 0, 10), (2, D2, "B  ", 1, 20), (3, D2, "C2", None, None), (4, D2, " N ", None, None)]
    df = spark.createDataFrame(rows, "codcat int, snapshot_date date, descat string, activo int, woocommerce_id int")
    got = {r.codigo_item: (r.crud, r.descripcion, r.activo) for r in C.category_changes(df).collect()}
    assert got == {"1": ("U", "A", 0), "3": ("U", "C2", 0), "4": ("I", "N", 0)}


def test_case_insensitive_collation_option(spark):
    # Made-up categories: only the case of a name changes.
    rows = [(1, D1, "Pinturas", 1, 10), (1, D2, "PINTURAS  ", 1, 10)]
    df = spark.createDataFrame(rows, "codcat int, snapshot_date date, descat string, activo int, woocommerce_id int")
    assert C.category_changes(df).count() == 1
    assert C.category_changes(df, collation="UTF8_LCASE_RTRIM").count() == 0
