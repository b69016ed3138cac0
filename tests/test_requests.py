"""Requests to the shop, the replies to them, and what a round leaves behind."""

import json
from datetime import datetime
from decimal import Decimal as D

from storebridge import jobs, schemas
from storebridge.operators import outbox as OB
from storebridge.operators import sync
from storebridge.plans import full_sync, requests, versions
from storebridge.sources.tables import Tables

PATCHES = ("id bigint, shop_id bigint, sku string, changed array<string>, name string, ean string, "
           "short_description string, low_stock_amount decimal(15,4), category_id int")
PAYLOAD = ("event_id bigint, action string, shop_id bigint, sku string, name string, stock_quantity decimal(15,4), "
           "regular_price decimal(18,2), status string, short_description string, low_stock_amount decimal(15,4), "
           "category_id int, ean string")


def objects(spark):
    """One create and three updates made up for the test."""
    created = spark.createDataFrame(
        [(5, "create", None, "90", 'Pipe 1" \\', D(2), D("3.50"), "publish", "UND", None, None, "")], PAYLOAD)
    patches = spark.createDataFrame(
        [(7, 1, "10", ["low_stock_amount", "category_id"], None, None, None, None, 0),
         (8, 1, "10", ["name"], "Newer", None, None, None, None),
         (6, 1, "10", ["name", "ean"], "Older", "123", None, None, None),
         (9, 2, "20", [], None, None, None, None, None)], PATCHES)
    return requests.whole_products(created, "event_id").unionByName(requests.changed_products(patches))


def test_documents_carry_exactly_what_is_sent(spark):
    (doc,) = [json.loads(r.value) for r in requests.documents(objects(spark), 50).collect()]
    assert doc["create"] == [{
        "sku": "90", "name": 'Pipe 1" \\', "stock_quantity": 2.0, "regular_price": 3.5, "status": "publish",
        "manage_stock": True, "short_description": "UND", "low_stock_amount": None, "categories": [],
        "meta_data": [{"id": 269384, "key": "_alg_ean", "value": ""}]}]
    assert doc["update"] == [
        {"id": 1, "name": "Older", "meta_data": [{"id": 269384, "key": "_alg_ean", "value": "123"}]},
        {"id": 1, "low_stock_amount": None, "categories": [{"id": 0}]}, {"id": 1, "name": "Newer"}]
    assert requests.documents(objects(spark), 2).count() == 2


def test_the_shop_keeps_the_last_value_sent(spark):
    shop = spark.createDataFrame(
        [(1, " 10", "Old", D(4), D(5), "KG", D(3), None, [(7,)], []), (2, None, "Other", None, None, None, None, None, [], [])],
        schemas.SHOP_PRODUCTS)
    after = {r.id: r for r in requests.shop_with_requests(shop, objects(spark)).collect()}
    assert len(after) == 3 and after[None].sku == "90" and after[None].ean == ""
    assert tuple(after[1])[:8] == (1, " 10", "Newer", D(4), D(5), "KG", None, "123")
    assert [c.id for c in after[1].categories] == [0] and after[2].name == "Other"


def test_full_sync_documents_clear_missing_values(spark):
    rows = spark.createDataFrame(
        [(1, "update", 4, "10", "A", D(1), D(1), "publish", "", None, 8, "9")], PAYLOAD).withColumnRenamed("event_id", "pos")
    doc = full_sync.request_documents(rows.selectExpr("*", "1 AS request_no"), blank_texts=True).first()
    (sent,) = doc.update
    assert doc.create == [] and doc.skus == ["10"]
    assert sent.id == 4 and sent.low_stock_amount is None and sent.manage_stock
    assert sent.description == "" and sent.tags == [] and sent.categories[0].id == 8


def test_sending_again_changes_nothing(spark, sf0001, tmp_path):
    t, base = Tables(spark, sf0001), str(tmp_path / "cycle")
    folder = requests.send_pending(spark, t.sync_outbox, t, base)
    assert requests.send_pending(spark, t.sync_outbox, t, base) == folder == versions.landed(spark, base)
    left = spark.read.parquet(f"{folder}/outbox")
    assert left.count() < t.sync_outbox.count()
    usable = "tipo IN (6, 8, 9) AND codigo_item IS NOT NULL AND crud IS NOT NULL"
    assert OB.pending(left).filter(usable).isEmpty()
    other = "tipo NOT IN (6, 8, 9)"
    assert left.filter(other).count() == t.sync_outbox.filter(other).count()


def test_a_round_settles_products_and_books_orders_once(spark, sf0001):
    rows = jobs.sync_round(spark, sf0001).cache()
    assert rows.filter("pending AND tipo IN (6, 8, 9) AND codigo_item IS NOT NULL AND crud IS NOT NULL").isEmpty()
    booked = [r.id_venta for r in rows.filter("tipo = 3 AND source_id IS NULL").collect()]
    assert sorted(booked) == sorted(r.id_venta for r in jobs.ledger_rows(spark, sf0001).collect())
    before = Tables(spark, sf0001).sync_outbox.filter("tipo NOT IN (6, 8, 9)").count()
    assert rows.filter("tipo NOT IN (6, 8, 9) AND source_id IS NOT NULL").count() == before


def test_replies_settle_skus_and_categories(spark):
    when = datetime(2026, 1, 1)
    replies = spark.createDataFrame(
        [(1, "full", when, when, ["1"], ["2", "3"], [(5, " 1 ")], [(6, "2"), (0, None)]),
         (2, "full", when, None, ["4"], [], None, None), (3, "cycle", when, when, ["4"], [], [(7, "4")], []),
         (4, "full", when, when, ["1", "5"], [], [(5, "1")], [])], schemas.SHOP_REPLIES)
    assert [(r.request_id, r.ok) for r in sync.check_replies(replies).orderBy("request_id").collect()] == [
        (1, True), (2, False), (3, True), (4, False)]
    skus = spark.createDataFrame([(str(i),) for i in range(1, 7)], "sku string")
    done = full_sync.pending_skus(full_sync.progress_table(skus, None), full_sync.echoed_skus(replies))
    assert tuple(full_sync.sync_progress(done).first()) == (2, 6, D("33.33"))
    assert tuple(full_sync.sync_progress(done.limit(0)).first()) == (0, 0, None)

    categories = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "codcat int, woocommerce_id int")
    events = spark.createDataFrame([(8, 1), (9, 1)], "id bigint, cod_cat_local int")
    told = spark.createDataFrame(
        [(1, when, 1, 11, "a", "updated", None), (2, when, 1, 12, "a", "updated", None), (3, when, 2, 0, "b", "error", "no"),
         (4, when, 3, 0, "c", "updated", None)], schemas.CATEGORY_REPLIES)
    got = sync.apply_category_replies(categories, events, told)
    assert sorted(map(tuple, got.collect())) == [(1, 12, 8), (2, None, None), (3, 30, None)]
