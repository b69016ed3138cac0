"""Exact copies against grouping in plain Python.  All texts are made up."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from storebridge.llm.exact_copies import exact_copies


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def check(spark, rows):
    # The further columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, mark string, run long")
    got = exact_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == grouped(rows)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_groups_match_plain_python(spark):
    odd = [None, "", " ", "\n\t ", "a b", "a  b", "a\vb", " a b", "a b ", "a b", "é\U0001F600", "A b", "x" * 200_000,
           "x" * 199_999 + "y", "same start of more than thirty two letters 1", "same start of more than thirty two letters 2"]
    rng = np.random.default_rng(3)
    check(spark, [(int(n), odd[k]) for n, k in enumerate(rng.integers(0, len(odd), 300))])


def test_a_text_with_most_copies_is_one_group(spark):
    rng = np.random.default_rng(4)
    rows = [(n, "copied  text" if rng.random() < 0.5 else f"text {rng.integers(0, 900)}") for n in range(4000)]
    check(spark, rows + rows[:3])  # three rows come twice


def test_empty_table_gives_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
