"""Several tables written as one version: readers see all of them or none.

Every version has a folder of its own.  It counts only once its row is in
``_versions``, a single small commit, so what a broken-off run leaves behind is
never read and nothing has to be removed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storebridge.session import path_exists


def land(tables: dict[str, DataFrame], base: str) -> str:
    """Write ``tables`` as the new current version under ``base``; returns its folder.

    A table with the one column ``value`` is written as text, one document a
    line, every other one as Parquet.
    """
    base, version = base.rstrip("/"), uuid.uuid4().hex
    folder = f"{base}/version={version}"
    for name, table in tables.items():
        writer = table.write.mode("errorifexists")
        (writer.text if table.columns == ["value"] else writer.parquet)(f"{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(version, stamp)], "version string, committed_at timestamp_ntz")
     .write.mode("append").parquet(f"{base}/_versions"))
    return folder


def landed(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest version under ``base``, or None where there is none yet."""
    base = base.rstrip("/")
    if not path_exists(spark, f"{base}/_versions/_SUCCESS"):
        return None
    newest = spark.read.parquet(f"{base}/_versions").orderBy(F.desc("committed_at"), F.desc("version")).first()
    return f"{base}/version={newest['version']}"
