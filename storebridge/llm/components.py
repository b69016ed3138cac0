"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed


def _hang(links: DataFrame, low_side: bool) -> DataFrame:
    """Hang neighbours on the smallest id around each node: all smaller ones
    and the node itself (``low_side``), or all larger ones."""
    if low_side:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
    least = around.groupBy("node").agg(F.min("near").alias("near_least")).select(
        F.col("node").alias("of"), F.least("node", "near_least").alias("least"))
    moved = around.join(least, F.col("node") == F.col("of"))
    if low_side:
        return moved.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("of").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct()
    return moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).where(
        "a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link: (node, component).

    ``links`` has two long columns.  Links are re-hung on ever smaller ids in
    alternation until nothing moves, which takes a number of rounds that grows
    with the logarithm of the nodes.  A node with very many neighbours never
    gathers them in one row; only counts and checksums reach the driver.
    """
    a, b = links.columns
    now = fixed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = state
        now = fixed(_hang(_hang(now, low_side=False), low_side=True), "links")
