"""Approximate nearest neighbours: one hierarchical navigable small-world graph
per shard of vectors, with the shards' answers merged.

Vectors are dealt over shards by a hash of their id.  Within a shard equal
vectors are one node.  A graph is stored as flat arrays, one row of neighbour
numbers per node and level, in a table of one row per shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed

SHARD = 4096
DEGREE = 16
QUERIES = 512  # of a block
BLOCKS = 64  # query blocks that one copy of a graph answers


def _near(vectors: np.ndarray, rows: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """For each of ``rows`` the ``k`` nearest others in ``among``, nearest first."""
    a, b = vectors[rows], vectors[among]
    d = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    d[rows[:, None] == among] = np.inf
    k = min(k, len(among) - 1)
    best = np.argpartition(d, k - 1, axis=1)[:, :k] if k < len(among) - 1 else np.argsort(d, axis=1)[:, :k]
    return among[np.take_along_axis(best, np.take_along_axis(d, best, 1).argsort(1), 1)]


def build_level(vectors: np.ndarray, members: np.ndarray, degree: int) -> np.ndarray:
    """Neighbours (-1 pads) of the members of one level.

    Of its nearest nodes each one keeps those that are nearer to it than to any
    kept before, which leaves links in all directions; then links are made mutual.
    """
    table = np.full((len(vectors), 2 * degree), -1, np.int32)
    if len(members) < 2:
        return table
    for at in range(0, len(members), 512):
        rows = members[at:at + 512]
        near = _near(vectors, rows, members, 2 * degree)
        points = vectors[near]
        own = ((points - vectors[rows][:, None]) ** 2).sum(2)
        kept = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            apart = ((points[:, :j] - points[:, j:j + 1]) ** 2).sum(2)
            kept[:, j] = ~((apart < own[:, j:j + 1]) & kept[:, :j]).any(1)
        kept[:, :3] = True
        kept &= kept.cumsum(1) <= degree
        order = np.argsort(~kept, axis=1, kind="stable")[:, :degree]
        table[rows, :order.shape[1]] = np.where(np.take_along_axis(kept, order, 1), np.take_along_axis(near, order, 1), -1)
    used = (table >= 0).sum(1)
    for a in members.tolist():
        for b in table[a, :degree].tolist():
            if b >= 0 and used[b] < 2 * degree and a not in table[b]:
                table[b, used[b]] = a
                used[b] += 1
    return table


def build_graph(vectors: np.ndarray, degree: int = DEGREE) -> list[np.ndarray]:
    """Neighbour tables from the ground level up.  Each level holds every 16th node
    of the one below, the last at most 16 nodes."""
    levels, members = [], np.arange(len(vectors))
    while True:
        levels.append(build_level(vectors, members, degree))
        if len(members) <= 16:
            return levels
        members = members[::16]


def search(vectors: np.ndarray, levels: list[np.ndarray], query: np.ndarray, width: int) -> list[tuple[float, int]]:
    """The ``width`` nearest nodes found by walking the graph from the top level down."""
    distance = lambda nodes: ((vectors[nodes] - query) ** 2).sum(1)
    at = 0  # node 0 stands on every level
    best = float(distance([at])[0])
    for table in reversed(levels[1:]):
        while len(near := table[at][table[at] >= 0]) and (d := distance(near)).min() < best:
            at, best = int(near[d.argmin()]), float(d.min())
    seen = np.zeros(len(vectors), bool)
    seen[at] = True
    todo, found = [(best, at)], [(-best, at)]
    while todo:
        d, at = heapq.heappop(todo)
        if len(found) >= width and d > -found[0][0]:
            break
        near = levels[0][at]
        near = near[near >= 0]
        near = near[~seen[near]]
        seen[near] = True
        for d, node in zip(distance(near).tolist(), near.tolist()):
            if len(found) < width or d < -found[0][0]:
                heapq.heappush(todo, (d, node))
                heapq.heappush(found, (-d, node))
                if len(found) > width:
                    heapq.heappop(found)
    return sorted((-d, node) for d, node in found)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and v (doubles) of the vectors that have a direction: not null, not
    empty, not all zero, with finite components only."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where("vec_id is not null and v is not null").where(fine)


def build_index(vectors: DataFrame, keep: int, shard_size: int = SHARD) -> DataFrame:
    """One row per shard and vector length: ids, vectors and graph as flat binary arrays.

    Of equal vectors in a shard, the ``keep`` smallest ids are stored; a search
    for fewer than ``keep`` neighbours can return no others of them.
    """
    shards = max(1, -(-vectors.count() // shard_size))

    def run(group: pa.Table) -> pa.Table:
        shard, dim = group.column("shard")[0].as_py(), group.column("dim")[0].as_py()
        ids = group.column("vec_id").to_numpy()
        flat = group.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dim)
        order = np.lexsort((ids,))
        ids, flat = ids[order], np.ascontiguousarray(flat[order]) + 0.0
        _, first, node = np.unique(flat.view(f"V{8 * dim}").ravel(), return_index=True, return_inverse=True)
        points, kept = flat[first], np.full((len(first), keep), -1, np.int64)
        used = np.zeros(len(first), int)
        for i, n in zip(ids.tolist(), node.ravel().tolist()):
            if used[n] < keep:
                kept[n, used[n]] = i
                used[n] += 1
        levels = build_graph(points.astype(np.float32))
        return pa.table({"shard": [shard], "dim": [dim], "nodes": [len(points)], "ids": [kept.tobytes()],
                         "points": [points.tobytes()], "levels": [[t.tobytes() for t in levels]]},
                        schema=pa.schema([("shard", pa.int64()), ("dim", pa.int64()), ("nodes", pa.int64()), ("ids", pa.binary()),
                                          ("points", pa.binary()), ("levels", pa.list_(pa.binary()))]))

    dealt = vectors.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.size("v").cast("long").alias("dim"))
    index = dealt.groupBy("shard", "dim").applyInArrow(
        run, "shard long, dim long, nodes long, ids binary, points binary, levels array<binary>")
    return fixed(index, "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, width: int = 48, shard_size: int = SHARD) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, both with vec_id and
    embedding, by Euclidean distance: query_id, rank from 1, vec_id, score.

    A query never finds its own id; ties go to the smaller id; repeated rows count
    once.  Vectors without a direction, and those of another length than the
    query, take no part.  Empty tables give an empty result.

    Queries travel to the graphs in blocks.  A task loads a graph once and answers
    the blocks that follow it; a further copy of the graph is made only for every
    ``BLOCKS`` of them, so that no task has to answer all queries.
    """
    rows = usable(vectors).dropDuplicates(["vec_id"])
    index = build_index(rows, k + 1, shard_size)
    asked = usable(queries).dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), "v", F.size("v").cast("long").alias("dim"))
    blocks = max(1, -(-asked.count() // QUERIES))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    packed = asked.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), "dim").agg(
        F.collect_list(F.struct("query_id", "v")).alias("asked"))  # about QUERIES each
    parts = F.sequence(F.lit(0), F.lit((blocks - 1) // BLOCKS)).cast("array<long>")
    graphs = index.withColumn("part", F.explode(parts)).withColumn("block", F.lit(-1).cast("long"))
    sent = packed.withColumn("part", F.floor(F.col("block") / BLOCKS)).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)).cast("array<long>")))
    key = ["shard", "dim", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                if row["block"] < 0:  # a graph; its queries follow
                    at = [row[c] for c in key]
                    ids = np.frombuffer(row["ids"], np.int64).reshape(row["nodes"], -1)
                    points = np.frombuffer(row["points"]).reshape(row["nodes"], -1)
                    small = points.astype(np.float32)
                    levels = [np.frombuffer(t, np.int32).reshape(row["nodes"], -1) for t in row["levels"]]
                    continue
                if at != [row[c] for c in key]:  # no vector of this length in the shard
                    continue
                found = []
                for q in row["asked"]:
                    query = np.array(q["v"])
                    near = [n for _, n in search(small, levels, query.astype(np.float32), width)]
                    exact = np.sqrt(((points[near] - query) ** 2).sum(1))
                    own = sorted((d, v) for d, n in zip(exact.tolist(), near) for v in ids[n].tolist()
                                 if v >= 0 and v != q["query_id"])[:k]
                    found += [(q["query_id"], v, d) for d, v in own]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    answers = graphs.unionByName(sent, allowMissingColumns=True).repartition(*key).sortWithinPartitions(*key, "block").mapInArrow(
        run, "query_id long, vec_id long, score double")
    ranked = answers.selectExpr("query_id", "row_number() over (partition by query_id order by score, vec_id) as rank",
                                "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
