"""Capture over several snapshots at once.  All rows here are made up."""

from datetime import date, datetime
from types import SimpleNamespace

from storebridge import schemas
from storebridge.plans.capture import capture_missed

DAYS = [date(2026, 3, n) for n in (1, 2, 5, 9)]


def tables(spark, days):
    named = [(d, n) for d, n in zip(DAYS, ["A", "B", "A", "A"]) if d in days]
    stock = [(d, v) for d, v in zip(DAYS, [1, 1, 2, None]) if d in days]
    return SimpleNamespace(
        erp_products=spark.createDataFrame([("7 ", d, n, "UND", None, "M", None, None, 1, None, None) for d, n in named], schemas.ERP_PRODUCTS),
        erp_stock=spark.createDataFrame([("01", "7", d, v) for d, v in stock], schemas.ERP_STOCK.replace("decimal(15,4)", "int")),
        erp_prices=spark.createDataFrame([("7", d, "UND", 1, None) for d in days], schemas.ERP_PRICES),
        web_categories=spark.createDataFrame([(1, d, "C", 1, d.day) for d in days], schemas.WEB_CATEGORIES),
        product_lines=spark.createDataFrame([], schemas.PRODUCT_LINES),
        sync_outbox=spark.createDataFrame([(40,)], "id long"))


def test_every_change_between_neighbours_is_captured_once(spark, tmp_path):
    run = lambda days: [(r.snapshot_date, r.tipo, r.id) for r in
                        capture_missed(spark, tables(spark, days), str(tmp_path / "outbox"), datetime(2026, 4, 1)).orderBy("id").collect()]
    first = run(DAYS[:3])
    # The name changes and changes back, the stock changes once, the shop id every time.
    assert sorted(r[:2] for r in first) == [(DAYS[1], 6), (DAYS[1], 10), (DAYS[2], 6), (DAYS[2], 8), (DAYS[2], 10)]
    assert [r[2] for r in first] == [41, 42, 43, 44, 45] and [r[0] for r in first] == sorted(r[0] for r in first)
    assert run(DAYS[:3]) == []
    # A later run goes on where the last one ended; a value that turns null emits nothing.
    assert run(DAYS) == [(DAYS[3], 10, 46)]
    assert run(DAYS) == []
