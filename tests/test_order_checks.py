"""Order follow-up on small orders made up for these tests."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from storebridge import schemas
from storebridge.operators import order_checks as C

ORDERS = ("delivery_id string, order_id bigint, status string, date_created timestamp_ntz, received_at timestamp_ntz, "
          "line_items array<struct<id:bigint,sku:string,name:string,quantity:decimal(15,4),price:decimal(18,6)>>")


def at(hour, minute=0, day=1):
    return datetime(2026, 3, day, hour, minute)


def item(sku, quantity=1, price=None):
    return (None, sku, None, None if quantity is None else D(quantity), None if price is None else D(price))


def parsed(spark, *rows):
    return spark.createDataFrame(list(rows), ORDERS)


def outbox(spark, *rows):
    """Outbox rows from dicts; what a dict leaves out is null."""
    names = [n for n, _ in schemas.columns(schemas.SYNC_OUTBOX)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.SYNC_OUTBOX)


def test_stock_goes_to_the_oldest_orders_first(spark):
    orders = parsed(
        spark,
        ("a", 1, "pending", at(9, 30), at(10), [item(" 77 ", 4), item("", 1), item("77", 0)]),
        ("b", 2, "processing", at(9, 10), at(10), [item("77", 5)]),
        ("c", 3, "on-hold", None, at(8), [item("77", 2), item("88", 1)]),
        ("d", 4, "completed", at(7), at(8), [item("77", 9)]),
        ("e", 5, "pending", at(6), at(7), [item("77", 9)]),
        ("f", 5, "cancelled", at(6), at(9), [item("77", 9)]),  # newer, so order 5 is closed
        ("g", 6, "pending", at(11, day=2), at(12), [item("77", 3), item("77", 1)]))
    today, before = date(2026, 3, 1), date(2026, 2, 1)
    stock = spark.createDataFrame(
        [("01 ", "77", today, D(10)), ("01", "77 ", today, D(8)), ("02", "77", today, D(99)),
         ("01", "77", before, D(50)), ("01", "88", today, D(-3))], schemas.ERP_STOCK)
    got = {(r.order_id, r.item_no): (r.sku, r.allocated, r.missing)
           for r in C.allocate_order_stock(orders, stock).collect()}
    assert got == {(2, 1): ("77", 5, 0), (1, 1): ("77", 4, 0), (6, 1): ("77", 1, 2), (6, 2): ("77", 0, 1),
                   (3, 1): ("77", 0, 2), (3, 2): ("88", 0, 1)}


def test_items_are_compared_with_the_price_in_force(spark):
    def price(i, sku, when, text):
        return dict(id=i, tipo=9, crud="U", codigo_item=sku, fecha_transaccion=when, infojson=text)

    events = outbox(spark, price(1, "77", at(8), '{"precio":10.5}'), price(2, "77 ", at(9), '{"precio":11}'),
                    price(3, "77", at(9), '{"precio":12}'), price(4, "77", at(10), '{"precio":null}'),
                    price(5, "77", at(12), '{"precio":99}'),
                    dict(id=6, tipo=6, crud="U", codigo_item="77", fecha_transaccion=at(9, 30), infojson='{"precio":1}'))
    orders = parsed(
        spark,
        ("a", 1, "pending", at(9), at(10), [item("77", price="12"), item("88", price="5"), item(None, price="5")]),
        ("b", 1, "pending", at(13), at(11), [item("77", price="1")]),  # a later delivery does not count
        ("c", 2, "pending", at(7, day=3), at(10), [item(" 77", price="100")]),
        ("d", 3, "pending", at(7), at(10), [item("77", price="3")]),
        ("e", 4, "pending", None, at(10), [item("77")]),
        ("f", None, "pending", at(9), at(10), [item("77", price="3")]))
    got = {(r.order_id, r.item_no): (r.in_force, r.difference) for r in C.order_price_check(orders, events).collect()}
    assert got == {(1, 1): (12, 0), (1, 2): (None, None), (1, 3): (None, None), (2, 1): (99, 1), (3, 1): (None, None),
                   (4, 1): (None, None)}


def test_new_statuses_reach_every_ledger_row_once(spark):
    def booked(i, order, code):
        return dict(id=i, tipo=3, id_venta=order, id_proforma=i + 100, ecommerce_status=code, fecha_transaccion=at(1))

    ledger = outbox(spark, booked(1, 1, 1), booked(2, 1, None), booked(3, 1, 5), booked(4, 2, 1), booked(5, 9, 1),
                    dict(id=6, tipo=1, id_venta=1, fecha_transaccion=at(1)))
    orders = parsed(spark, ("a", 1, "pending", None, at(1), []), ("b", 1, "cancelled", None, at(2), []),
                    ("c", 2, "Cancelled", None, at(2), []), ("d", 7, "completed", None, at(2), []))
    changes = C.refresh_order_status(orders, ledger)
    assert sorted(map(tuple, changes.collect())) == [(1, 1, 101, 1, 5), (2, 1, 102, None, 5)]
    after = C.with_new_status(ledger, changes)
    assert after.count() == 6 and after.drop("ecommerce_status").exceptAll(ledger.drop("ecommerce_status")).isEmpty()
    assert C.refresh_order_status(orders, after).isEmpty()


@pytest.mark.parametrize("job", [C.order_price_check, C.refresh_order_status])
def test_no_orders_give_no_rows(spark, job):
    assert job(parsed(spark), outbox(spark)).isEmpty()
