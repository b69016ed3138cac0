"""Ranked search against scoring every document in plain Python.  All texts are made up."""

import math
import re
from collections import Counter

import numpy as np

from storebridge.llm import lexical_search
from storebridge.llm.lexical_search import ranked


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def scored(docs, items, k):
    bags = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(b) for b in bags.values()), sum(b.total() for b in bags.values())
    holders = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        found = []
        for i, bag in bags.items():
            rest = 100 - 25 + 25 * bag.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * rest)) for t in terms(text) if t in bag)
            if score > 0:
                found.append((-score, i))
        out += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def made_up(seed, n):
    """Texts over a vocabulary in which few terms are common and most are rare."""
    rng = np.random.default_rng(seed)
    names = ["Alpha", "beta", "ÑU", "ñu", "x1", *[f"t{k}" for k in range(400)]]
    pick = lambda size: [names[min(len(names) - 1, int(v))] for v in rng.pareto(0.7, size)]
    return [" ".join(pick(int(rng.integers(1, 60)))) for _ in range(n)], [", ".join(pick(12)) for _ in range(25)]


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    texts, asked = made_up(5, 700)
    texts += [None, "", "--- ...", "alpha-beta_x1", texts[0], texts[0], "Long " * 40_000 + "t7"]
    docs, items = list(enumerate(texts)), [*enumerate(asked), (90, None), (91, "unseen"), (92, "!"), (93, "long t7 t7")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score long")
    query = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    want = scored(docs, items, 20)
    assert sorted(map(tuple, ranked(table.repartition(3), query).collect())) == want
    # Small blocks and several passes over the documents change nothing.
    for name, value in {"BLOCK_DOCS": 50, "WINDOW": 16, "SHORT": 8, "QUERY_BYTES": 300}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(map(tuple, ranked(table.repartition(2), query).collect())) == want


def test_documents_out_of_reach_are_skipped():
    ids = np.arange(10_000)
    rare, common = np.array([3, 9_000]), np.arange(10_000)
    best = lexical_search.Best(1)
    lexical_search.search_block([(rare, np.array([50, 90]), 10), (common, np.full(10_000, 2), 1)], ids, best)
    assert (best.ids.tolist(), best.scores.tolist()) == ([9_000], [902])


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked(docs.limit(0), items).count() == 0
    assert ranked(docs, items.limit(0)).count() == 0
