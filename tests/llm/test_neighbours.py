"""Neighbours over several shards and several copies of each graph, against all distances."""

import numpy as np

from storebridge.llm import neighbours


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES", 16)
    monkeypatch.setattr(neighbours, "BLOCKS", 2)
    points = np.random.default_rng(4).normal(size=(3000, 32)).astype(np.float32)
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(5000, [1.0, 2.0]), (5001, [1.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_size=500).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert got.pop(5000) == {5001: 1.0}
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        distance[q] = np.inf
        hits += len(set(np.argsort(distance)[:10].tolist()) & set(found))
        assert len(found) == 10 and all(abs(distance[v] - d) < 1e-12 for v, d in found.items())
    assert len(got) == 150 and hits / 1500 >= 0.9
