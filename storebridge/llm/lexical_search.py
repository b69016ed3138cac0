"""The documents that match each text of a query set best, by weighted terms.

Documents are indexed in blocks: one row holds the term lists of some thousand
documents as flat arrays.  A block is searched in two ways at once.  The short
lists of a query are summed term at a time into accumulators.  These then act as
one more list with a known highest score, beside the long lists, which are read
document at a time: a document that occurs only in lists whose highest scores
together cannot reach the best found so far is skipped.  Each task keeps the best
of all its blocks, and the tasks' lists are merged.

Scores are whole numbers, so they do not depend on the order of summing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storebridge.llm import words
from storebridge.llm.tables import fixed, slices

# Terms are runs of letters, digits and all characters beyond ASCII.
GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_DOCS = 8192
BLOCK_POSTINGS = 1 << 22
WINDOW = 2048  # documents of a block judged at a time
SHORT = 64  # a list is short when it names less than one in so many documents of the block
QUERY_BYTES = 1 << 20  # query text searched for in one pass over the documents

INDEX = ("ids array<long>, lengths array<long>, terms array<int>, counts array<int>, docs array<int>, "
         "uses array<int>, n_docs long, n_terms long")


def term_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every term of ``texts``: the place of its text and its hash, piece by piece."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    done = 0
    for piece in words.pieces(LOWER[np.frombuffer(b"\0".join(texts), np.uint8)], GAPS):
        starts, stops = words.spans(piece, GAPS)
        yield np.searchsorted(ends, starts + done, "right"), words.hashes(piece, starts, stops)
        done += len(piece)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first)


def index_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Term lists of the documents, a row a block, for the terms whose hashes are in
    ``vocabulary`` (sorted).  Lengths and totals count all terms."""
    def build(batches):
        ids, lengths, keys, uses, held = [], [], [], [], 0

        def block():
            term, count = np.concatenate(keys), np.concatenate(uses)
            order = np.argsort(term, kind="stable")  # by term, then document
            term, count = term[order], count[order]
            found, first = np.unique(term >> 32, return_index=True)
            n = np.concatenate(lengths)
            row = [np.concatenate(ids), n, found, np.diff(np.append(first, len(term))), term & 0xFFFFFFFF, count]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.list_(pa.int64() if k < 2 else pa.int32())) for k, v in enumerate(row)]
                + [pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])],
                ["ids", "lengths", "terms", "counts", "docs", "uses", "n_docs", "n_terms"])

        for batch in slices(batches, "text"):
            texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            length, parts = np.zeros(len(texts), np.int64), []
            for text, term in term_hashes(texts):
                length += np.bincount(text, minlength=len(texts))
                at = np.searchsorted(vocabulary, term)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == term
                parts.append(_summed((at[known] << 32) + text[known] + held, np.ones(known.sum(), np.int64)))
            key, use = _summed(*(np.concatenate(p) for p in zip(*parts)))
            ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            lengths.append(length)
            keys.append(key)
            uses.append(use)
            held += len(texts)
            if held >= BLOCK_DOCS or sum(map(len, keys)) >= BLOCK_POSTINGS:
                yield block()
                ids, lengths, keys, uses, held = [], [], [], [], 0
        if held:
            yield block()

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX)


class Best:
    """The ``k`` highest scores so far, equal ones by smaller id, and the score that
    a document must reach to get in."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def search_block(lists: list[tuple[np.ndarray, np.ndarray, int]], ids: np.ndarray, best: Best) -> None:
    """Add the best documents of a block to ``best``.  Each of ``lists`` has places of
    documents in order, their scores before weighting, and the weight."""
    short = [x for x in lists if len(x[0]) * SHORT < len(ids)]
    readers = [x for x in lists if len(x[0]) * SHORT >= len(ids)]
    if short:  # term at a time
        readers.append((*_summed(np.concatenate([d for d, _, _ in short]),
                                 np.concatenate([s * w for _, s, w in short])), 1))
    readers = sorted(((int(s.max()) * w, d, s, w) for d, s, w in readers), key=lambda r: r[0])
    reach = np.cumsum([r[0] for r in readers])  # highest sum of the first readers

    for low in range(0, len(ids), WINDOW):  # document at a time
        total = np.zeros(min(WINDOW, len(ids) - low), np.int64)
        optional = int(np.searchsorted(reach, best.least))  # alone, these cannot reach the best
        for _, docs, scores, weight in readers[optional:]:
            a, b = np.searchsorted(docs, [low, low + WINDOW])
            total[docs[a:b] - low] += scores[a:b] * weight
        found = np.flatnonzero(total)
        for k in range(optional - 1, -1, -1):
            found = found[total[found] + reach[k] >= best.least]
            if not len(found):
                break
            _, docs, scores, weight = readers[k]
            at = np.minimum(np.searchsorted(docs, found + low), len(docs) - 1)
            hit = docs[at] == found + low
            total[found[hit]] += scores[at[hit]] * weight
        found = found[total[found] >= best.least]
        if len(found):
            best.add(total[found], ids[found + low])


def search(index: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, n_terms: int,
           k: int) -> DataFrame:
    """The best ``k`` documents of each task for each query (its id, places of its
    terms in the vocabulary, and their weights)."""
    size = 1 + max(int(terms.max()) for _, terms, _ in queries)

    def run(batches):
        best = [Best(k) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, terms, counts, docs, uses = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in range(6))
                rest = 75 + 25 * n_docs * lengths // max(1, n_terms)
                scores = 1_000_000_000 * uses // (1000 * uses + 12 * rest[docs])
                ends = np.cumsum(counts)
                place = np.full(size, -1)
                inside = terms < size
                place[terms[inside]] = np.flatnonzero(inside)
                for (_, wanted, weights), kept in zip(queries, best):
                    at = place[wanted]
                    lists = [(docs[ends[t] - counts[t]:ends[t]], scores[ends[t] - counts[t]:ends[t]], int(w))
                             for t, w in zip(at[at >= 0], weights[at >= 0])]
                    if lists:
                        search_block(lists, ids, kept)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q[0] for q in queries], [len(b.ids) for b in best]).astype(np.int64)),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["item_id", "doc_id", "score"])

    return index.select("ids", "lengths", "terms", "counts", "docs", "uses").mapInArrow(
        run, "item_id long, doc_id long, score long")


def _passes(queries: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    """The query texts by id, as many at a time as one pass searches for."""
    found, size = defaultdict(list), 0
    for row in queries.where(F.col("item_id").isNotNull()).select(
            F.col("item_id").cast("long"), F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        if size > QUERY_BYTES and row.item_id not in found:
            yield found
            found, size = defaultdict(list), 0
        found[row.item_id].append(bytes(row.text or b""))
        size += len(row.text or b"")
    yield found


def ranked(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each text of ``queries`` best.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; further columns
    are ignored.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest
    score first and equal scores by smaller id.  Only scores above 0 are listed, so a
    query without terms, or whose terms no document has, gives no rows.  Rows that
    share an item id are one query.  Null texts have no terms, rows without an id take no
    part, and where a table is empty, so is the result.

    A term weighs more the fewer documents hold it, and counts less per use the more
    often and the longer the document.
    """
    results = []
    for texts in _passes(queries):
        wanted = {item: np.concatenate([h for _, h in term_hashes(t)]) for item, t in texts.items()}
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *wanted.values()]))
        if not len(vocabulary):
            continue
        index = fixed(index_terms(docs, vocabulary), "term-lists")
        n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = dict(index.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms").agg(F.sum("counts")).collect())
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
                           for t in range(len(vocabulary))])
        asked = []
        for item, hashes in wanted.items():
            terms, uses = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
            if len(terms):
                asked.append((item, terms, uses * weight[terms]))
        results.append(fixed(search(index, asked, n_docs, n_terms, k), "ranked"))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
