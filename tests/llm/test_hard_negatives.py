"""Hard negatives against scoring every pair in plain Python.  All vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from storebridge.llm import hard_negatives
from storebridge.llm.hard_negatives import curve_places, mine


def mined(rows):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (4 - len(v)), label
    out = []
    for a, (v, label) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in usable.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, i, n, j, -p, -s) for n, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 4)).round(1)
    vectors[100:160] = vectors[7]  # many copies, so many equal scores
    rows = [(n, v.tolist(), int(rng.integers(0, 3))) for n, v in enumerate(vectors)]
    rows += [(400, None, 1), (410, [1.0, None, 0.0, 0.0], 1), (420, [float("nan")] * 4, 1), (430, [float("inf")] * 4, 0),
             (440, [0.0] * 4, 0), (450, [1.0, 1.0], 0), (460, [], 0), (470, [1.0] * 4, None), (None, [1.0] * 4, 0),
             (480, [1.0, 0.5, 0.0, 0.2], 9)]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, rows[20], rows[21]]],
                                  "vec_id long, embedding array<float>, label int, block int")
    want, anchors = mined(rows), F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, mine(table, anchors).collect())) == want
    # Small blocks and slices change nothing.
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "SLICE", 25)
    assert sorted(map(tuple, mine(table, anchors).collect())) == want


def test_neighbours_on_the_curve_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    places = [bytes(p) for p in curve_places(grid, 3)]
    walk = grid[sorted(range(len(grid)), key=places.__getitem__)]
    assert len(set(places)) == len(grid)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_far_blocks_are_not_needed():
    anchors = np.array([1]), np.array([0]), np.array([[10, -10]])
    wanted = hard_negatives.Wanted(anchors, np.array([[500]]), np.array([[900]]), True, 10, np.float64)
    assert wanted.needs([20, -40], [40, -20], 0, 3).all()  # scores from 400 to 800
    assert not wanted.needs([20, -40], [40, -20], 0, 0).any()  # only rows of the anchor's label
    assert not wanted.needs([0, 0], [40, 20], 0, 3).any()  # at most 400
    assert not wanted.needs([60, -70], [80, -60], 0, 3).any()  # at least 1200


def test_empty_table_gives_no_rows(spark):
    assert mine(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0
