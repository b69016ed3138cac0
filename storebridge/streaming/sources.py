"""Streaming reads of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storebridge import schemas
from storebridge.session import path_exists


def landed_stream(spark: SparkSession, folder: str, table: str, files: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one table as they land in ``folder``.

    ``files`` names the table's file (default: every file is the table's).  Where
    that name is a folder of part files, as large tables are written, its parts
    are streamed.  The schema is the table's declared one, never inferred.
    """
    if files and path_exists(spark, f"{folder}/{files}/"):
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{files}")
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
            folder, files = f"{folder}/{files}", None
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
