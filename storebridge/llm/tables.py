"""Shared helpers of the training-data operators: reading landed tables and
fixing intermediate results in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storebridge.session import run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fixed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared one and read it back.

    Later stages then neither repeat the work behind ``df`` nor lose it with
    an executor.  Unlike a checkpoint the copy is columnar and compressed, so
    readers take only the columns they need.  The folder stays until the
    caller has used the result and clears the shared folder.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``column`` holds about
    ``max_bytes`` (one row at least), so that memory does not follow text length."""
    for batch in batches:
        sizes = [len(x) if (x := v.as_buffer()) is not None else 0
                 for v in batch.column(column).cast(pa.large_binary())]
        start = total = 0
        for i, n in enumerate(sizes):
            if i > start and total + n > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)
