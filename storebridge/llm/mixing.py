"""Mixing documents to target shares of tokens per domain, by soft membership.

A classifier trained on a labelled table gives each document a probability for
every domain.  Projected gradient steps then fit one rate of at least 1 per
document, so that the expected tokens per domain, summed over all documents,
come close to the targets in the least-squares sense.

A document's rate depends on its probabilities and the steps taken so far only,
so each step is one aggregation over a narrow table, and the driver sees one
number per domain.  No Python runs on the executors.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed

# Groups of characters whose shares describe a text, language aside.
GROUPS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "symbols": "#*$%&|<>=_/\\^~{}[]+@",
    "calls": "!?",
    "stops": ".,;:'\"()-",
    "blanks": " \t\n\r\x0b\x0c",
}
WEIGHT = 100  # a text weighs as much as this many characters, however long it is


def features(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens (words) and the share of each character group, the rest last."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.greatest(F.length("text"), F.lit(1)).cast("double")
    shares = [(F.length("text") - F.length(F.translate("text", chars, ""))) / size for chars in GROUPS.values()]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
        F.array(*shares).alias("x")).withColumn("x", F.concat("x", F.array(1 - reduce(
            lambda a, b: a + b, [F.get("x", k) for k in range(len(shares))]))))


def posteriors(measured: DataFrame, labels: DataFrame) -> tuple[list[str], Column]:
    """Domains and the column of their probabilities, from naive Bayes over the
    character groups.  ``labels`` has doc_id and domain; nulls take no part."""
    width = len(GROUPS) + 1
    known = labels.where("domain is not null").select(F.col("doc_id").alias("of"), F.col("domain").cast("string"))
    rows = measured.join(known, F.col("doc_id") == F.col("of")).groupBy("domain").agg(
        F.count("*").alias("n"), *[F.avg(F.get("x", k)).alias(f"m{k}") for k in range(width)]).orderBy("domain").collect()
    if not rows:
        return [], F.array().cast("array<double>")
    every = sum(r["n"] for r in rows)
    logs = [(math.log(r["n"] / every), [WEIGHT * math.log(r[f"m{k}"] + 1e-3) for k in range(width)]) for r in rows]
    scores = F.array(*[F.lit(prior) + reduce(lambda a, b: a + b, [F.get("x", k) * w for k, w in enumerate(ws)])
                       for prior, ws in logs])
    best = F.transform(F.array(scores), lambda s: F.transform(s, lambda v: F.exp(v - F.array_max(s))))
    return [r["domain"] for r in rows], F.get(F.transform(best, lambda s: F.transform(
        s, lambda v: v / F.aggregate(s, F.lit(0.0), lambda a, b: a + b))), 0)


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after the given steps: from 1, each adds its product with the
    probabilities, and what falls below 1 returns to 1."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(1.0), rate + reduce(
            lambda a, b: a + b, [F.get("p", k) * float(v) for k, v in enumerate(step)]))
    return rate


def fit_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], tolerance: float = 1e-3,
              most_steps: int = 40) -> DataFrame:
    """Rates at which to take documents so that domains reach their target shares.

    ``targets`` maps domains to weights; a domain it leaves out has target 0.  The
    total is set so that no domain has to shrink, and no rate is below 1: every
    document stays, and rare domains repeat.  Where domains overlap so much that no
    such rates reach the targets, the shares end between their own and the targets: the
    steps end once they no longer move the totals.

    Returns per row of ``docs``: doc_id, n_tokens, domains (probabilities by name)
    and rate.  Null and empty texts have no tokens and are judged by their prior.
    Where no labelled document has a domain with a target, as in an empty table, every rate is 1.
    """
    measured = fixed(features(docs), "mixing-features")
    names, p = posteriors(measured, labels)
    rows = fixed(measured.select("doc_id", "n_tokens", p.alias("p")), "mixing-domains")
    k, steps = len(names), []
    weight = np.array([max(0.0, targets.get(n, 0.0)) for n in names])
    goal = last = None
    for _ in range(most_steps if weight.sum() else 0):
        rate = _rate(steps)
        got = rows.select("p", "n_tokens", rate.alias("r")).agg(
            *[F.sum(F.get("p", i) * F.col("n_tokens") * F.col("r")).alias(f"t{i}") for i in range(k)],
            *[F.sum(F.get("p", i) * F.get("p", j) * F.col("n_tokens")).alias(f"g{i}_{j}")
              for i in range(k) for j in range(i, k)]).first()
        total = np.array([got[f"t{i}"] or 0.0 for i in range(k)])
        if goal is None:
            wanted = weight > 0
            goal = weight * (total[wanted] / weight[wanted]).max()
        miss = goal - total
        near = tolerance * max(1.0, goal.sum())
        if np.abs(miss).max() <= near or last is not None and np.abs(total - last).max() <= near / 10:
            break
        last = total
        gram = np.array([[got[f"g{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(k)] for i in range(k)])
        # The gradient in the metric of the spread of all documents over domains, in
        # which a step of this length never overshoots, whichever rates stay at 1.
        steps.append(np.linalg.solve(gram + 1e-6 * max(1.0, np.trace(gram)) * np.eye(k), miss))
    domains = F.map_from_arrays(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("p"))
    return rows.select("doc_id", "n_tokens", domains.alias("domains"), _rate(steps).alias("rate"))


def repeated(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each document as many times as its rate says.  The fraction of a
    rate is met on average, by a hash of the id, so that reruns agree."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1_000_000)) / 1_000_000
    copies = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select(
        F.col("doc_id").alias("of"), (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).alias("times"))
    # The columns of ``docs`` stay in a struct of their own, so that none can clash.
    rows = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left")
    times = F.greatest(F.lit(1), F.coalesce("times", F.lit(1)).cast("int"))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")
