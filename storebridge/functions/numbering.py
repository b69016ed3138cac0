"""Consecutive numbering in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order, sorted inside each range and
written to the checkpoint folder, which fixes which range holds which row even
if an executor is lost later.  Each row then gets its position inside its
range plus the number of rows in all earlier ranges.  Only one small table
(one row per range) is broadcast.  When the order does not matter, the rows
are numbered in place as they are partitioned, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storebridge.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _offset_positions(frozen: DataFrame, start: Column | int, name: str) -> DataFrame:
    positioned = (frozen
                  .withColumn("_range", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.col("_range").cast("long"), _ROW_BITS)))
    sizes = positioned.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (positioned.join(F.broadcast(offsets), "_range")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_range", "_pos", "_offset"))


def number_rows_any_order(df: DataFrame, start: Column | int, name: str) -> DataFrame:
    """Add column ``name`` = start, start+1, ... in no particular order.

    For ids that only need to be distinct and consecutive: the rows are
    written to the checkpoint folder as they are partitioned, then numbered in
    place, so there is no shuffle and no sort.
    """
    return _offset_positions(materialize(df), start, name)


def number_rows(df: DataFrame, order: list[Column | str], start: Column | int, name: str,
                ranges: int | None = None) -> DataFrame:
    """Add column ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique key) so numbering is
    repeatable.  ``start`` may be a scalar-subquery column.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ranges = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    return _offset_positions(sorted_ranges, start, name)
