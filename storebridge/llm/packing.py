"""Packing of tokenized documents into sequences of fixed length.

Documents are tokenized, ended with a separator and, only where longer than a
sequence, cut.  The pieces are packed by a grouping genetic algorithm: an
individual is a set of bins; crossover injects whole well-filled bins of one
parent into the other, dissolves the bins that now hold a piece twice, and
best-fits the displaced pieces.  Pieces are dealt over shards of bounded size;
several islands evolve a packing of each shard and pass their elite on to the
next island between epochs.  What ends up in poorly filled bins is gathered
from all shards and packed again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed, slices

SHARD = 4096
ISLANDS = 2

# Texts of ASCII and Western European letters, to which the fast path applies,
# and how the vocabulary's rules cut them, lower-cased, into words.
UNUSUAL = re.compile(r"[^\t-\r\x20-\x7eÀ-ÖØ-öø-ÿ]|<\|")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# The vocabulary spells bytes as visible characters: printable Latin-1 stands for
# itself, the other bytes for the characters from code 256 on, in order.
VISIBLE = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
SPELLING = {b: chr(b) for b in VISIBLE} | {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit values.

    The vocabulary encodes each word by itself, so the ids of recent words are
    remembered.  Texts with unusual characters go through the tokenizer whole.
    """

    LIMIT = 400_000

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.whole, self.known = Tokenizer.from_str(vocabulary), {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [None if UNUSUAL.search(t) else WORDS.findall(t.lower()) for t in (x or "" for x in texts)]
        if len(self.known) > self.LIMIT:
            self.known.clear()
        model = self.whole.model
        for word in {w for words in cut if words for w in words}.difference(self.known):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(SPELLING)
            self.known[word] = b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(spelled)])
        return [np.array(self.whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() if words is None
                else b"".join(map(self.known.__getitem__, words)) for t, words in zip(texts, cut)]


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: key (unique), doc_id, piece, start,
    length and ``ids``.  Every document, an empty one too, ends with ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, key = WordTokenizer(shared.value), TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", 1 << 20):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text").to_pylist())):
                ids += end
                for n, at in enumerate(range(0, len(ids), step)):
                    own = ids[at:at + step]
                    rows.append((key, doc, n, at // 4, len(own) // 4, own))
                    key += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])],
                ["key", "doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "key long, doc_id long, piece long, start long, length long, ids binary")


def squeezed(ids: bytes) -> bytes:
    """Token ids, compressed; the first four bytes give their size."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()
    return len(ids).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(data: bytes) -> bytes:
    """The token ids of ``squeezed``."""
    planes = pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


def best_fit(bins: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the bin it fills best, or a new one."""
    room: dict[int, list[int]] = {}
    free = 0  # bit r is set while a bin with r tokens of room exists
    for k, own in enumerate(bins):
        left = capacity - sum(lengths[i] for i in own)
        room.setdefault(left, []).append(k)
        free |= 1 << left
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            k = room[left].pop()
            if not room[left]:
                free ^= 1 << left
            bins[k].append(i)
        else:
            k, left = len(bins), capacity
            bins.append([i])
        room.setdefault(left - size, []).append(k)
        free |= 1 << left - size
    return bins


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> float:
    """Mean squared fill: higher with fewer bins, and with room kept together."""
    return sum((sum(lengths[i] for i in own) / capacity) ** 2 for own in bins) / max(1, len(bins))


def crossed(one: list[list[int]], other: list[list[int]], lengths: list[int], capacity: int,
            rng: np.random.Generator) -> list[list[int]]:
    """A child: well-filled bins of ``other`` injected into ``one``."""
    fills = np.array([sum(lengths[i] for i in own) for own in other])
    good = np.flatnonzero(fills >= np.quantile(fills, 0.5))
    injected = [list(other[k]) for k in rng.choice(good, max(1, len(good) // 2), replace=False)]
    placed = {i for own in injected for i in own}
    child, displaced = injected, []
    for own in one:
        if placed.isdisjoint(own):
            child.append(list(own))
        else:
            displaced += [i for i in own if i not in placed]
    # The emptiest bins are opened too, so that their pieces can trade places.
    child.sort(key=lambda own: sum(lengths[i] for i in own))
    for own in child[:2]:
        displaced += own
    return best_fit(child[2:], displaced, lengths, capacity)


def evolved(lengths: list[int], capacity: int, seed: int, elites: list[list[list[int]]] = (), population: int = 4,
            generations: int = 12) -> list[list[int]]:
    """The best packing found from ``elites`` and new individuals.  Stops early
    when no packing could use fewer bins."""
    rng, least = np.random.default_rng(seed), -(-sum(lengths) // capacity)
    group = [list(e) for e in elites] or [best_fit([], list(range(len(lengths))), lengths, capacity)]
    if min(map(len, group)) > least:
        while len(group) < population:
            some = rng.permutation(len(lengths)).tolist()
            group.append(best_fit(best_fit([], some[:len(some) // 3], lengths, capacity), some[len(some) // 3:],
                                  lengths, capacity))
        for _ in range(generations):
            group.sort(key=lambda bins: (len(bins), -fitness(bins, lengths, capacity)))
            if len(group[0]) <= least:
                break
            a, b = rng.choice(population, 2, replace=False)
            group[-1] = crossed(group[min(a, b)], group[max(a, b)], lengths, capacity, rng)
    return min(group, key=lambda bins: (len(bins), -fitness(bins, lengths, capacity)))


def _epoch(rows: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every (shard, island) once.  ``rows`` names for each piece the bin it
    had in each elite; the new elite goes to the island itself and to the next."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        shard, island = int(group["shard"].iloc[0]), int(group["island"].iloc[0])
        group = group.sort_values(["elite", "key"])
        first = group[group["elite"] == group["elite"].iloc[0]]
        lengths, elites = first["length"].tolist(), []
        for _, own in group[group["bin"] >= 0].groupby("elite"):
            bins: dict[int, list[int]] = {}
            for i, k in enumerate(own["bin"].tolist()):
                bins.setdefault(k, []).append(i)
            elites.append(list(bins.values()))
        best = evolved(lengths, capacity, hash((epoch, shard, island)) & 0xFFFFFFFF, elites)
        place = np.empty(len(lengths), np.int64)
        for k, own in enumerate(best):
            place[own] = k
        score = len(best) - fitness(best, lengths, capacity)
        return pd.concat([first.assign(bin=place, island=to, elite=island, score=score)
                          for to in sorted({island, (island + 1) % ISLANDS})])

    return rows.groupBy("shard", "island").applyInPandas(
        run, "shard long, island long, elite long, key long, length long, bin long, score double")


def _packed(pieces: DataFrame, capacity: int, epochs: int, name: str) -> DataFrame:
    """Shard and bin of every piece of (key, length)."""
    shards = max(1, -(-pieces.count() // SHARD))
    rows = pieces.select(
        F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"),
        F.explode(F.array(*[F.lit(i).cast("long") for i in range(ISLANDS)])).alias("island"),
        F.lit(0).cast("long").alias("elite"), "key", "length", F.lit(-1).cast("long").alias("bin"), F.lit(0.0).alias("score"))
    for epoch in range(epochs):
        rows = _epoch(rows, capacity, epoch)
    rows = fixed(rows, name)
    best = rows.groupBy("shard").agg(F.min_by("elite", F.struct("score", "elite")).alias("best")).withColumnRenamed(
        "shard", "of")
    return rows.join(best, (F.col("shard") == F.col("of")) & (F.col("elite") == F.col("best"))).select(
        "shard", "bin", "key", "length").dropDuplicates(["key"])


def plan(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None, epochs: int = 2,
         well_filled: float = 0.98) -> tuple[DataFrame, DataFrame]:
    """The written pieces of all documents, and the place of each.

    The pieces have key, doc_id, piece, start (tokens of its document before it),
    length and ids (little-endian unsigned 32-bit); the places have key, sequence_id
    and offset in the sequence.  Offsets leave no gaps.  A null text is an empty
    document and holds the separator only; repeated rows are packed each for itself.
    """
    pieces = fixed(tokenized_pieces(docs, tokenizer_json(tokenizer_dir), capacity), "pieces")
    part = _packed(pieces.where(F.col("length") < capacity).select("key", "length"), capacity, epochs, "packing")
    fill = part.groupBy("shard", "bin").agg(F.sum("length").alias("fill")).withColumnsRenamed(
        {"shard": "of", "bin": "at"})
    part = fixed(part.join(fill, (F.col("shard") == F.col("of")) & (F.col("bin") == F.col("at"))).drop("of", "at"),
                 "packed")
    good = F.col("fill") >= well_filled * capacity
    again = _packed(part.where(~good).select("key", "length"), capacity, epochs, "repacking")
    number = (F.col("shard") * SHARD * 4 + F.col("bin")) * 3
    placed = part.where(good).select("key", "length", number.alias("sequence_id")).union(
        again.select("key", "length", (number + 1).alias("sequence_id"))).union(
        pieces.where(F.col("length") == capacity).select("key", "length", (F.col("key") * 3 + 2).alias("sequence_id")))
    before = "coalesce(sum(length) over (partition by sequence_id order by key rows between unbounded preceding and 1 preceding), 0)"
    return pieces, placed.select("key", "sequence_id", F.expr(before).alias("offset"))


def pack(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens: the pieces of
    ``plan`` with their tokens and places.

    Tokens travel to their places compressed, the bytes of equal rank together: ids
    leave most of their upper bytes empty, which the shuffle's own codec hardly uses.
    """
    pieces, places = plan(docs, capacity, tokenizer_dir)

    def changed(rows: DataFrame, change: Callable[[bytes], bytes]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "ids"):
                ids = pa.array([change(x) for x in part.column("ids").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([ids if c == "ids" else part.column(c) for c in part.schema.names],
                                                 part.schema.names)
        return rows.mapInArrow(run, rows.schema)

    return changed(changed(pieces, squeezed).join(places, "key").drop("key"), restored)
