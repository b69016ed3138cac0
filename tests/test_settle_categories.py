"""Rounds of category publishing against a plain-Python version."""

import json
import os
from collections import defaultdict
from datetime import datetime

import pytest

from storebridge import schemas
from storebridge.operators import capture, outbox
from storebridge.plans.categories import outbox_after, settle_categories
from storebridge.sources.tables import Tables, current_rows


def by_hand(categories, outbox_rows, changes, replies):
    names = {}
    for row in sorted(outbox_rows, key=lambda r: r.id):
        names[row.codcat] = row.name
    names |= {int(r.codigo_item): r.descripcion.strip() or None for r in changes}
    answers = defaultdict(list)
    for r in sorted(replies, key=lambda r: (r.replied_at, r.reply_id)):
        answers[r.cod_cat_local].append(r)
    out = {}
    for c in categories:
        shop_id, pending, name, used = c.woocommerce_id, c.codcat in names, names.get(c.codcat), 0
        for r in answers[c.codcat]:
            if not pending or name is None:
                break
            used += 1
            if r.status != "error":
                pending, shop_id, name = r.id != shop_id, r.id, (c.descat or "").strip() or None
        out[c.codcat] = shop_id, used, pending
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rounds_match_plain_python(spark, scale):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    pending = outbox.pending(t.sync_outbox).where("tipo = 10")
    named = outbox.decode_payloads(pending, keep=["codigo_item"]).selectExpr(
        "id", "try_cast(trim(codigo_item) as int) as codcat", "descripcion as name")
    want = by_hand(current_rows(t.web_categories).collect(), named.collect(), capture.category_changes(t.web_categories).collect(),
                   t.category_replies.collect())
    settled = settle_categories(t.web_categories, t.sync_outbox, t.category_replies)
    assert {r.codcat: (r.woocommerce_id, r.replies_used, r.pending) for r in settled.categories.collect()} == want
    assert settled.rounds == max(used for _, used, _ in want.values())
    left = outbox_after(t.sync_outbox, settled, datetime(2027, 1, 1))
    assert left.where("tipo <> 10").count() == t.sync_outbox.where("tipo <> 10").count()
    assert {int(r.codigo_item) for r in left.where("tipo = 10").collect() if r.codigo_item and r.codigo_item.strip().isdigit()
            } & set(want) == {c for c, (_, _, still) in want.items() if still}
    assert left.select("id").distinct().count() == left.count()


def test_a_new_shop_id_is_sent_again(spark):
    # Made-up categories: 1 gets an id and confirms it, 2 meets an error first, 3 runs out of replies.
    day = datetime(2026, 1, 1).date()
    cats = spark.createDataFrame([(n, day, f"C{n}", 1, None) for n in (1, 2, 3)], schemas.WEB_CATEGORIES)
    events = spark.createDataFrame([(n, 10, "U", datetime(2026, 1, 1), str(n), None, None, '{"descripcion":"x"}', None, None, None, None)
                                    for n in (1, 2, 3)], schemas.SYNC_OUTBOX)
    replies = spark.createDataFrame([(k, datetime(2026, 1, 2, k), c, i, "n", s, None) for k, (c, i, s) in enumerate(
        [(1, 70, "created"), (1, 70, "exists"), (1, 99, "updated"), (2, 0, "error"), (2, 71, "created"), (2, 71, "updated"),
         (3, 72, "created")])], schemas.CATEGORY_REPLIES)
    settled = settle_categories(cats, events, replies)
    assert sorted((r.codcat, r.woocommerce_id, r.replies_used, r.pending) for r in settled.categories.collect()) == [
        (1, 70, 2, False), (2, 71, 3, False), (3, 72, 1, True)]
    assert settled.rounds == 3
    assert [json.loads(r.infojson) for r in settled.events.collect()] == [{"descripcion": "C3", "woocommerce_id": 72, "activo": 1}]
