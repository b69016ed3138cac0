"""Hard negatives for contrastive training: rows of another label that score nearly as
high for an anchor as its positives do.

The vectors are ordered along a Hilbert curve, so that neighbours in space come
close together, and written as Parquet blocks that carry the least and greatest
value of every dimension.  Interval arithmetic over these gives the highest and the
lowest score that any row of a block can have for an anchor.  An anchor's windows of
wanted scores then choose the blocks that have to be read for them.

Anchors are taken in slices of neighbours on the curve, each small enough to hand to
every task.  Scores are inner products of whole numbers, so nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storebridge.functions.numbering import number_rows
from storebridge.llm.tables import fixed
from storebridge.session import run_dir

BLOCK = 4096  # vectors of a block
SLICE = 16_384  # anchors searched for in one pass
CHUNK = 512  # anchors scored at once
KEY_BITS = 128  # leading bits of the place on the curve that order the rows
NONE = -(2 ** 62)  # below every score

BLOCKS = ("block long, ids array<long>, labels array<long>, vectors array<long>, low array<long>, high array<long>, "
          "low_label long, high_label long")
ZONE = ["block", "low", "high", "low_label", "high_label"]
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def curve_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates of ``bits`` bits, as one
    row of bytes each, by the transposed form of the index."""
    x = points.T.astype(np.uint32).copy()
    for k in range(bits - 1, 0, -1):
        q, p = np.uint32(1 << k), np.uint32((1 << k) - 1)
        for axis in x:
            turned = (axis & q) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & p).astype(np.uint32)
            x[0] ^= np.where(turned, p, swap)
            axis ^= swap
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    flip = np.zeros(x.shape[1], np.uint32)
    for k in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint32(1 << k), np.uint32((1 << k) - 1), np.uint32(0))
    x ^= flip
    each = [(x >> np.uint32(k)) & np.uint32(1) for k in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(each).T.astype(np.uint8), axis=1)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whole_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """Usable rows with their vectors as whole numbers, the vectors' length, and the
    largest absolute value."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    size, short, top = rows.agg(
        F.max(F.size("vector")), F.min(F.size("vector")),
        F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    if size and short < size:
        zeros = F.array_repeat(F.lit(0).cast("long"), size)
        rows = rows.withColumn("vector", F.slice(F.concat("vector", zeros), 1, size))
    return rows, size or 0, top or 0


def on_curve(rows: DataFrame, size: int, top: int) -> DataFrame:
    """The rows with ``curve``, the beginning of their place on the Hilbert curve."""
    bits = min(16, -(-KEY_BITS // size))

    def place(batches):
        for batch in batches:
            spread = (matrix(batch.column("vector"), size) / max(top, 1) + 1) * (1 << (bits - 1))
            keys = curve_places(np.clip(spread, 0, (1 << bits) - 1), bits)[:, :KEY_BITS // 8]
            yield batch.append_column("curve", pa.array([k.tobytes() for k in keys], pa.binary()))

    return rows.mapInArrow(place, "vec_id long, label long, vector array<long>, curve binary")


def cut_blocks(placed: DataFrame, size: int) -> DataFrame:
    """Blocks of neighbours on the curve with the range of every dimension.  Rows that
    repeat an id and its vector are taken once."""
    def cut(batches):
        def block(rows):
            ids, labels, vectors = (np.concatenate(p) for p in zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), *(pa.array([v], pa.list_(pa.int64())) for v in (
                    ids, labels, vectors.ravel(), vectors.min(axis=0), vectors.max(axis=0))),
                 pa.array([int(labels.min())]), pa.array([int(labels.max())])],
                ["block", "ids", "labels", "vectors", "low", "high", "low_label", "high_label"])

        rows, held, last = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, curve = batch.column("vec_id").to_numpy(), batch.column("curve").to_pylist()
            new = np.array([(i, c) != before for i, c, before in zip(ids, curve, [last, *zip(ids, curve)])])
            last = (ids[-1], curve[-1])
            kept = ids[new], batch.column("label").to_numpy()[new], matrix(batch.column("vector"), size)[new]
            while len(kept[0]):
                room = BLOCK - held
                rows.append([v[:room] for v in kept])
                held, kept = held + len(rows[-1][0]), [v[room:] for v in kept]
                if held == BLOCK:
                    yield block(rows)
                    rows, held = [], 0
        if held:
            yield block(rows)

    return placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id").mapInArrow(cut, BLOCKS)


class Wanted:
    """What a slice of anchors looks for: up to ``k`` rows in each of its windows.

    A window is a range of scores.  Rows in it have the anchor's label, or another one
    if ``other`` is set.  ``ids`` and ``scores`` hold the best rows found so far.
    """

    def __init__(self, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], least: np.ndarray, most: np.ndarray,
                 other: bool, k: int, exact: type):
        self.anchors, self.labels, self.vectors = anchors[0], anchors[1], anchors[2].astype(exact)
        self.least, self.most, self.other, self.k = least, most, other, k
        self.ids, self.scores = np.zeros((2, *least.shape, k), np.int64)
        self.scores[:] = NONE

    def needs(self, low, high, low_label: int, high_label: int) -> np.ndarray:
        """Which windows a block with these ranges can still have rows for."""
        low, high = np.asarray(low, self.vectors.dtype), np.asarray(high, self.vectors.dtype)
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        highest, lowest = up @ high + down @ low, up @ low + down @ high
        if self.other:
            fits = (self.labels != low_label) | (self.labels != high_label)
        else:
            fits = (self.labels >= low_label) & (self.labels <= high_label)
        return (fits[:, None] & (highest[:, None] >= np.maximum(self.least, self.scores[:, :, -1]))
                & (lowest[:, None] <= self.most))

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, needed: np.ndarray) -> None:
        """Score the rows of a block for the windows that need it."""
        vectors = vectors.astype(self.vectors.dtype)
        asking = np.flatnonzero(needed.any(axis=1))
        for at in np.split(asking, range(CHUNK, len(asking), CHUNK)):
            scores = (self.vectors[at] @ vectors.T).astype(np.int64)
            usable = ((labels == self.labels[at, None]) != self.other) & (ids != self.anchors[at, None])
            for w in np.flatnonzero(needed[at].any(axis=0)):
                least = np.maximum(self.least[at, w], self.scores[at, w, -1])
                self._keep(at, w, np.where(usable & (scores <= self.most[at, w, None]), scores, NONE), least, ids)

    def _keep(self, at: np.ndarray, w: int, scores: np.ndarray, least: np.ndarray, ids: np.ndarray) -> None:
        hit = scores >= np.maximum(least, NONE + 1)[:, None]
        if scores.shape[1] > self.k and np.count_nonzero(hit) > 8 * self.k * len(at):
            hit &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(hit)
        if not len(row):
            return
        old = np.repeat(np.arange(len(at)), self.k)
        row = np.concatenate([old, row])
        score = np.concatenate([self.scores[at, w].ravel(), scores[hit]])
        found = np.concatenate([self.ids[at, w].ravel(), ids[column]])
        order = np.lexsort([found, -score, row])
        first = np.searchsorted(row[order], np.arange(len(at)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[at, w], self.ids[at, w] = score[best], found[best]


def search(blocks: DataFrame, wanted: Wanted) -> DataFrame:
    """The best rows for every window: places of its anchor and window, id and score."""
    def choose(batches):
        for batch in batches:
            zones = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([z["block"] for z in zones if wanted.needs(
                z["low"], z["high"], z["low_label"], z["high_label"]).any()], pa.int64())], ["block"])

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors, low, high = (
                    batch.column(c)[row].values.to_numpy() for c in ("ids", "labels", "vectors", "low", "high"))
                needed = wanted.needs(low, high, batch.column("low_label")[row].as_py(), batch.column("high_label")[row].as_py())
                if needed.any():
                    wanted.read(ids, labels, vectors.reshape(len(ids), -1), needed)
        anchor, window, place = np.nonzero(wanted.scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(window), pa.array(wanted.ids[anchor, window, place]),
             pa.array(wanted.scores[anchor, window, place])], ["anchor", "window", "vec_id", "score"])

    chosen = blocks.select(*ZONE).mapInArrow(choose, "block long")
    found = blocks.join(chosen, "block", "left_semi").mapInArrow(read, "anchor long, window long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= wanted.k)


def anchor_slices(anchors: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, some thousand neighbours at a time."""
    placed = number_rows(anchors.dropDuplicates(["vec_id"]), ["curve", "vec_id"], 0, "place")
    for start in range(0, placed.count(), SLICE):
        part = placed.where(F.col("place").between(start, start + SLICE - 1)).select("vec_id", "label", "vector").toArrow()
        part = part.combine_chunks()
        yield (part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"].combine_chunks(), size))


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
         most: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` that ``anchor`` is true for.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, whose values are multiplied by
    ``scale`` and rounded down; scores are inner products of these and must fit a
    long.  An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each, the result lists the first ``negatives`` rows of other
    labels whose score is from ``least`` to ``most`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    Higher scores come first, equal ones by smaller id.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite value
    take no part.  Short vectors are filled up with zeros, rows that come twice count
    once, and further columns are ignored.  Where nothing fits, the result is empty.
    """
    spark = vectors.sparkSession
    rows, size, top = whole_vectors(vectors, scale)
    if not size:
        return spark.createDataFrame([], RESULT)
    placed = on_curve(rows, size, top)
    blocks = fixed(cut_blocks(placed, size), "vector-blocks")
    # Floating-point products are exact up to 2 ** 53 and much faster.
    exact = np.float64 if top * top * size < 2 ** 53 else np.int64
    path = run_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(f"{path}/slice=-1")
    for n, anchors in enumerate(anchor_slices(placed.where(anchor), size)):
        open_ended = np.full((len(anchors[0]), 1), NONE + 1), np.full((len(anchors[0]), 1), -NONE)
        found = search(blocks, Wanted(anchors, *open_ended, False, positives, exact)).toArrow()
        at, rank = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        ids, scores = np.zeros((2, len(anchors[0]), positives), np.int64)
        ids[at, rank], scores[at, rank] = found["vec_id"].to_numpy(), found["score"].to_numpy()
        low, high = np.full(scores.shape, -NONE), np.full(scores.shape, NONE)  # nothing fits a missing positive
        low[at, rank], high[at, rank] = -(-least * scores[at, rank] // 100), most * scores[at, rank] // 100
        pairs = spark.createDataFrame(pa.table({
            "anchor": at, "window": rank.astype(np.int64), "anchor_id": anchors[0][at], "positive_id": ids[at, rank],
            "positive_score": scores[at, rank]}))
        (search(blocks, Wanted(anchors, low, high, True, negatives, exact)).join(F.broadcast(pairs), ["anchor", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{path}/slice={n}"))
    return spark.read.schema(RESULT).parquet(path).select(*[c.split()[0] for c in RESULT.split(", ")])
