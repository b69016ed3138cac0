"""Restocking and reconciling web orders against plain-Python versions on the sample tables."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from storebridge import jobs
from storebridge.sources.tables import Tables, current_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_restocking_takes_the_largest_stocks_first(spark, folder):
    need, has = defaultdict(Decimal), defaultdict(dict)
    for r in jobs.allocate_order_stock(spark, folder).collect():
        need[r.sku] += r.missing
    for r in current_rows(Tables(spark, folder).erp_stock).collect():
        store, sku = r.codtda.strip(), r.coditm.strip()
        if store != "01" and (r.stock or 0) > 0:
            has[sku][store] = max(r.stock, has[sku].get(store, 0))
    want = set()
    for sku, left in need.items():
        for store, stock in sorted(has[sku].items(), key=lambda s: (-s[1], s[0])):
            if left > 0:
                want.add((sku, store, min(left, stock)))
                left -= min(left, stock)
        if left > 0:
            want.add((sku, None, left))
    got = [tuple(r) for r in jobs.restock_orders(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_orders_are_compared_with_their_quotations(spark, folder):
    t = Tables(spark, folder)
    newest, booked = {}, defaultdict(set)
    for r in sorted(jobs._parsed(spark, folder).collect(), key=lambda r: (r.received_at, r.delivery_id)):
        newest[r.order_id] = r.total
    for r in t.sync_outbox.where("tipo = 3").collect():
        booked[r.id_venta].add(r.id_proforma)
    heads = {r.negr: r.pventa for r in t.erp_proformas.collect()}
    lines = defaultdict(list)
    for r in t.erp_proforma_lines.collect():
        lines[r.negr].append(r.pventatot)
    want = {}
    for order in {*newest, *booked} - {None}:
        found = [n for n in booked[order] if n in heads]
        of_lines = [x for n in found for x in lines[n]]
        totals = newest.get(order), sum(heads[n] for n in found) if found else None, sum(of_lines) if of_lines else None
        verdict = ("not_in_shop" if order not in newest else "not_booked" if not found else "booked_twice" if len(found) > 1
                   else "ok" if None not in totals and len(set(totals)) == 1 else "differs")
        want[order] = totals[0], len(found), *totals[1:], verdict
    got = jobs.reconcile_orders(spark, folder).collect()
    assert {r.order_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
