"""Random keys found by their randomness alone.  All keys and paths are made up."""

import random
import string
import time

import pytest

from storebridge.llm import secrets

ALPHABETS = {
    "base32": string.ascii_uppercase + "234567",
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "letters": string.ascii_letters,
}
PARTS = ("source value order customer import export daily report window stream table number index handler "
         "service account update request payload product catalog warehouse delivery invoice").split()


def test_random_keys_are_found_and_readable_tokens_are_not(spark):
    rng = random.Random(5)
    rows = [(n, name, "The key is " + "".join(rng.choices(alphabet, k=32)) + " for now.")
            for name, alphabet in ALPHABETS.items() for n in range(300)]
    for n in range(300):
        words = rng.sample(PARTS, 5)
        rows += [(n, "path", "See " + "/".join(words) + " there."), (n, "snake", "_".join(words)),
                 (n, "camel", "".join(w.title() for w in words)), (n, "dated", "-".join(words[:3]) + "-2024-10-17")]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    found = secrets.find_secrets(docs, with_rows=True).selectExpr("row.kind", "row.text", "spans").collect()
    share = {}
    for r in found:
        hit = any(s.kind == 3 for s in r.spans)
        share.setdefault(r.kind, []).append(hit)
        if hit and r.kind in ALPHABETS:
            assert [r.text[s.start:s.end] for s in r.spans] == [r.text[11:43]]
    share = {kind: sum(hits) / len(hits) for kind, hits in share.items()}
    assert all(share[kind] >= 0.9 for kind in ALPHABETS), share
    assert all(share[kind] <= 0.02 for kind in ("path", "snake", "camel", "dated")), share


@pytest.mark.parametrize("piece", ["0123456789abcdef0123456789abcdef01234567 ", "password=hunter2hunter2 and "])
def test_long_texts_take_time_in_proportion(spark, piece):
    took = []
    for n in (100, 10_000, 20_000):
        docs = spark.createDataFrame([(1, piece * n)], "doc_id long, text string")
        start = time.time()
        row = secrets.find_secrets(docs).first()
        took.append(time.time() - start)
        size = len(piece)
        assert len(row.spans) == n and row.spans[-1].start == size * (n - 1)
    assert took[2] < 3 * took[1] + 2
