from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storebridge.functions.numbering import number_rows
from storebridge.operators import outbox as OB
from storebridge.operators import sync as S
from storebridge.sources.tables import Tables, read_table

from sync_by_hand import decode, differs, product_patch


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_decode_matches_hand_reading(spark, sf001):
    rows = [r for r in _table(sf001, "sync_outbox") if r["tipo"] in (6, 9, 10)]
    got = {r.id: r for r in OB.decoded_outbox(read_table(spark, sf001, "sync_outbox")).collect()}
    assert len(got) == len(rows)
    bad = []
    for r in rows:
        valid, fields = decode(r["infojson"])
        g = got[r["id"]]
        if g.valid != valid or any(differs(getattr(g, k), v) for k, v in fields.items()):
            bad.append((r["id"], r["infojson"], g, fields))
    assert not bad, bad[:3]


def test_decode_odd_payloads(spark):
    # Made-up payloads: one per tolerance rule.
    texts = ['{"descripcion":"  Tubo  ","categoria":"3","stockmin":2.5,"activo":null}', '[1,2]', '', None,
             '{"descripcion":5,"unidad":""}', '{"descripcion":"a\tb"}', '{"a":1', '{"precio":12.5} x']
    df = spark.createDataFrame([(i, 6, t) for i, t in enumerate(texts)], "id bigint, tipo tinyint, infojson string")
    got = {r.id: r for r in OB.decode_payloads(df).collect()}
    assert got[0].valid and got[0].descripcion == "Tubo" and got[0].categoria is None
    assert got[0].stockmin == Decimal("2.5000") and got[0].activo is None
    assert [got[i].valid for i in range(1, 8)] == [False, False, False, True, False, False, False]
    assert got[4].descripcion is None and got[4].unidad is None


def _cycle(spark, folder):
    t = Tables(spark, folder)
    compacted = OB.compact_outbox(t.sync_outbox, 100).checkpoint()
    return t, compacted


def test_product_patches_match_hand_reading(spark, sf001):
    t, compacted = _cycle(spark, sf001)
    shop = {r["id"]: r for r in _table(sf001, "shop_products")}
    matches = {r.id: r for r in S.match_shop(compacted, t.shop_products).collect()}
    events = [r for r in compacted.collect() if r.tipo == 6 and r.id in matches and matches[r.id].action == "update"]
    got = {r.id: r for r in S.product_patches(compacted, t.shop_products).collect()}
    assert set(got) == {e.id for e in events}
    for e in events:
        _, fields = decode(e.infojson)
        changed, values = product_patch(fields, shop[matches[e.id].shop_id])
        g = got[e.id]
        assert g.changed == changed
        for k in ("name", "ean", "short_description", "low_stock_amount", "category_id"):
            assert getattr(g, k) == values.get(k)


def test_price_and_stock_patches_match_hand_reading(spark, sf001):
    t, compacted = _cycle(spark, sf001)
    shop = {r["id"]: r for r in _table(sf001, "shop_products")}
    matches = {r.id: r for r in S.match_shop(compacted, t.shop_products).collect()}
    rows = {r.id: r for r in compacted.collect()}
    for p in S.price_patches(compacted, t.shop_products).collect():
        _, fields = decode(rows[p.id].infojson)
        precio = fields["precio"] if fields["precio"] is not None else Decimal(0)
        d = differs(precio, shop[matches[p.id].shop_id]["regular_price"])
        assert p.changed == (["regular_price"] if d else []) and p.regular_price == (precio if d else None)
    for p in S.stock_patches(compacted, t.shop_products, "01").collect():
        e = rows[p.id]
        d = e.codigo_tienda == "01" and differs(e.stock, shop[matches[p.id].shop_id]["stock_quantity"])
        assert p.changed == (["stock_quantity"] if d else []) and p.stock_quantity == (e.stock if d else None)


def test_compaction_is_idempotent(spark, sf001):
    o = read_table(spark, sf001, "sync_outbox")
    once = OB.compact_outbox(o, None)
    again = OB.compact_outbox(once.withColumn("fecha_actualizacion_stock", F.lit(None).cast("timestamp_ntz")), None)
    assert sorted(once.collect()) == sorted(again.collect())


def test_store_key_keeps_both_stores(spark):
    # Made-up outbox: one SKU changes in two stores; without the store the later hides the earlier.
    rows = [(1, 8, "U", "10007 ", "01", Decimal(5)), (2, 8, "U", "10007", "02", Decimal(7))]
    df = spark.createDataFrame(rows, "id bigint, tipo tinyint, crud string, codigo_item string, codigo_tienda string, "
                                     "stock decimal(15,4)").withColumn(
        "fecha_actualizacion_stock", F.lit(None).cast("timestamp_ntz")).withColumn(
        "infojson", F.lit(None).cast("string")).withColumn("fecha_transaccion", F.lit(None).cast("timestamp_ntz"))
    assert [r.id for r in OB.compact_outbox(df, 100).collect()] == [2]
    assert sorted(r.id for r in OB.compact_outbox(df, 100, by_store=True).collect()) == [1, 2]
    acked = OB.compact_outbox(df, 100, by_store=True).filter("id = 1")
    assert [r.id for r in OB.purge_outbox_bounded(df, acked).collect()] == [1]
    assert sorted(r.id for r in OB.purge_outbox(df, acked).collect()) == [1, 2]


def test_numbering_is_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    out = number_rows(df, ["k"], 101, "n", ranges=7).collect()
    assert sorted(r.n for r in out) == list(range(101, 5101))
    assert all(r.n == r.k + 101 for r in out)


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert number_rows(df, ["k"], 1, "n").count() == 0


def test_numbering_in_any_order_is_consecutive(spark):
    from storebridge.functions.numbering import number_rows_any_order
    df = spark.range(0, 3000, numPartitions=5).select(F.col("id").alias("k"))
    out = number_rows_any_order(df, 7, "n").collect()
    assert sorted(r.n for r in out) == list(range(7, 3007))
    assert len({r.k for r in out}) == 3000


def test_patches_without_a_change_are_not_sent(spark):
    patches = spark.createDataFrame([(1, 10, ["name"]), (2, 11, [])], "id long, shop_id long, changed array<string>")
    more = spark.createDataFrame([(3, 10, [])], "id long, shop_id long, changed array<string>")
    assert sorted(map(tuple, S.drop_noop_patches(patches, more).collect())) == [(1, 10, True), (2, 11, False), (3, 10, False)]
