"""Near-duplicate documents by minhash with tensored banding.

A document is the set of its word shingles.  Ordinary banding computes a fresh
group of minhashes for every hash table.  Here two small collections of
half-keys are computed, and each pair of a half-key from the one and a half-key
from the other forms the key of one table: 2 x 8 half-keys of 2 minhashes give
64 tables of 4 minhashes for 32 minhashes instead of 256.

Documents with equal sets are folded into one first.  In each table, documents
that share a key are tied to the smallest id there when short sketches of both
agree well enough; the documents tied to one id are then compared with it and
with each other on their full sets, in blocks of bounded size.  In a group of
several blocks, the documents that prove linked to its smallest id belong
together already; each of the others still meets every member, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.components import components
from storebridge.llm.tables import fixed, slices
from storebridge.llm.words import BLANKS, hashes, mixed, pieces, spans

HALVES = 8      # half-keys in each of the two collections
ROWS = 2        # minhashes in a half-key
AGREE = 20      # of 32 sketch digits; pairs at 0.8 or more reach it but for 1 in 1,000
BLOCK_DOCS = 4096
BLOCK_SHINGLES = 4_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_seeds = np.random.default_rng(20).integers(1, 1 << 62, (2, 2 * HALVES * ROWS)).astype(np.uint64)


def shingles(data: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, A to Z lower-cased.
    A text with fewer words is one run; one without words has none."""
    words = []
    for piece in pieces(data or b"", BLANKS):
        piece = LOWER[piece]
        words.append(hashes(piece, *spans(piece, BLANKS)))
    word = np.concatenate(words)
    if not len(word):
        return word
    width = min(width, len(word))
    n = len(word) - width + 1
    runs = np.full(n, width, np.uint64)
    for j in range(width):
        runs = mixed(runs * np.uint64(0x100000001B3) + word[j:j + n])
    return np.unique(runs)


def minhashes(sets: np.ndarray, block: int = 1 << 14) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    add, times = _seeds
    low = np.full(len(add), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(sets), block):
        low = np.minimum(low, ((sets[at:at + block, None] ^ add) * (times | np.uint64(1))).min(0))
    return mixed(low)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set size, fingerprint of the set, half-keys, and a sketch of 4 bits per minhash."""
    digits = np.arange(16, dtype=np.uint64) * np.uint64(4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sizes, prints, halves, left, right = [], [], [], [], []
            for text in part.column("text").to_pylist():
                own = shingles(text, width)
                sizes.append(len(own))
                if not len(own):
                    for column in (prints, halves, left, right):
                        column.append(None)
                    continue
                prints.append(blake2b(own.tobytes(), digest_size=16).digest())
                low = minhashes(own)
                key = low[0::ROWS]
                for j in range(1, ROWS):
                    key = mixed(key * np.uint64(31) + low[j::ROWS])
                halves.append(key.view(np.int64).tolist())
                nibbles = (low & np.uint64(15)).reshape(2, 16) << digits
                a, b = np.bitwise_or.reduce(nibbles, axis=1).view(np.int64).tolist()
                left.append(a)
                right.append(b)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(halves, pa.list_(pa.int64())), pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                ["doc_id", "n_shingles", "print", "halves", "s1", "s2"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, print binary, halves array<long>, s1 long, s2 long")


def _differing(x, y):
    """How many of the 16 sketch digits in two longs differ."""
    x = x.bitwiseXOR(y)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))


def ties(sets: DataFrame) -> DataFrame:
    """Distinct (leader, doc_id, n_shingles): documents that share a table key with
    the smallest id under it and whose sketches agree."""
    keys = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(HALVES - 1)), lambda i: F.transform(
        F.sequence(F.lit(HALVES), F.lit(2 * HALVES - 1)),
        lambda j: F.xxhash64(i * HALVES + j, F.get("halves", i), F.get("halves", j)))))
    rows = sets.select("doc_id", "n_shingles", "s1", "s2", F.explode(keys).alias("key"))
    leaders = (rows.groupBy("key").agg(F.min("doc_id").alias("leader"), F.min_by("s1", "doc_id").alias("l1"),
                                       F.min_by("s2", "doc_id").alias("l2"), F.count("*").alias("n"))
               .where("n > 1").withColumnRenamed("key", "of"))
    close = _differing(F.col("s1"), F.col("l1")) + _differing(F.col("s2"), F.col("l2")) <= 32 - AGREE
    return rows.join(leaders, (F.col("key") == F.col("of")) & (F.col("doc_id") != F.col("leader")) & close).select(
        "leader", "doc_id", "n_shingles").distinct()


def linked(sets: list[np.ndarray], percent: int, columns: int = 2048) -> np.ndarray:
    """For each set of a block, the first set that it reaches through pairs whose
    intersection is at least ``percent`` of their union.  All pairs are counted
    at once, as products of incidence matrices over the shared elements."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), sizes), count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), columns):
        lo, hi = np.searchsorted(column, (start, start + columns))
        matrix = np.zeros((n, columns), np.float32)
        matrix[owner[lo:hi], column[lo:hi] - start] = 1
        both += matrix @ matrix.T
    both = both.astype(np.int64)
    near = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(near, True)
    first, before = np.arange(n), None
    while before is None or (first != before).any():
        before = first
        first = np.array([first[row].min() for row in near])
        first = first[first]
    return first


def compared(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each block; ``members`` has id, leader and block."""
    rows = docs.join(members, F.col("doc_id") == F.col("id")).select("leader", "block", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            ids = np.array(ids, np.int64)
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            root = ids[linked([sets[i] for i in order], percent)]
            return pa.RecordBatch.from_arrays([pa.array(root[root != ids]), pa.array(ids[root != ids])], ["a", "b"])

        group, ids, sets = None, [], []
        for part in slices(batches, "text"):
            for leader, block, doc, text in zip(*(part.column(k).to_pylist() for k in range(4))):
                if (leader, block) != group:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    group, ids, sets = (leader, block), [], []
                ids.append(doc)
                sets.append(shingles(text, width))
        if len(ids) > 1:
            yield links(ids, sets)

    return rows.repartition("leader", "block").sortWithinPartitions("leader", "block").mapInArrow(
        run, "a long, b long")


def _blocks(tied: DataFrame, name: str, share: int = 1) -> DataFrame:
    """Per leader (``of``), as ``name``, how many blocks its documents fill if they may
    take one part in ``share`` of each."""
    return tied.groupBy(F.col("leader").alias("of")).agg(F.greatest(
        F.ceil(share * F.count("*") / BLOCK_DOCS), F.ceil(share * F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias(name))


def confirmed(docs: DataFrame, tied: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on full sets, from the documents tied to each leader.
    They connect all near duplicates of a group, however many blocks it fills.

    Large groups are first dealt over blocks that each hold the leader too.  Pairs
    of different blocks are then compared unless both are linked to the leader.
    """
    dealt = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    groups = fixed(_blocks(tied, "blocks"), "groups")
    members = tied.join(groups, F.col("leader") == F.col("of")).select(
        F.col("doc_id").alias("id"), "leader", dealt("blocks").alias("block"))
    leads = groups.select(F.col("of").alias("id"), F.col("of").alias("leader"), every("blocks").alias("block"))
    links = compared(docs, members.union(leads), width, percent)
    large = groups.where("blocks > 1").select("of")
    if large.isEmpty():
        return links

    links = fixed(links, "block-links")
    large = fixed(tied.join(large, F.col("leader") == F.col("of")).drop("of"), "large-groups")
    apart = fixed(large.join(links, (F.col("leader") == F.col("a")) & (F.col("doc_id") == F.col("b")), "left_anti"), "apart")
    # Half a block of the documents left meets half a block of all, in every combination.
    grid = fixed(_blocks(apart, "rows", 2).join(_blocks(large, "columns", 2), "of"), "block-pairs")
    left, right = (rows.join(grid, F.col("leader") == F.col("of")) for rows in (apart, large))
    left = left.select("doc_id", "leader", "columns", dealt("rows").alias("row"), every("columns").alias("column"))
    right = right.select("doc_id", "leader", "columns", every("rows").alias("row"), dealt("columns").alias("column"))
    pairs = left.union(right).select(F.col("doc_id").alias("id"), "leader", (
        F.col("row").cast("long") * F.col("columns") + F.col("column")).alias("block")).distinct()
    return links.union(compared(docs, pairs, width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` of their union in
    common, directly or through others.

    Returns per row of ``docs``: doc_id, n_shingles, component_id (the smallest id
    of its group) and ``kept``, true for that document.  Texts that are null or
    hold no word are linked with nothing.  Rows that share an id count as one
    document; a row without an id is grouped with nothing, has a null
    component_id and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints = fixed(signatures(texts, width), "signatures")
    sets = fixed(prints.where("print is not null and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("halves").alias("halves"),
        F.first("s1").alias("s1"), F.first("s2").alias("s2")), "sets")
    tied = fixed(ties(sets), "ties")
    links = confirmed(texts, tied, width, percent)
    copies = prints.join(sets.select(F.col("print").alias("of"), F.col("doc_id").alias("first_id")),
                         F.col("print") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("first_id"))
    found = components(links)
    component = F.coalesce("component", "first_id")
    return copies.join(found, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))
