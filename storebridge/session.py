"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and
# skew splitting, UTC session time so timestamp_ntz values never shift, and no
# web UI.  Streaming state lives in RocksDB on local disk rather than on the
# JVM heap, since the compaction stream keeps one row per (SKU, type,
# operation); changelog checkpoints upload only each batch's changes.  The
# state store is fixed when a stream's checkpoint is first written.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Target size of one shuffle or scan partition: small enough to sort and
# aggregate in an executor's memory share without spilling much, large enough
# that per-task overhead stays small.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(total_cores: int, shuffle_bytes: int) -> dict[str, str]:
    """Partition settings for a cluster of ``total_cores`` whose largest shuffle
    moves about ``shuffle_bytes`` (the pruned columns a stage reads, before
    partial aggregation shrinks them).

    The initial shuffle width gives every partition about ``PARTITION_BYTES``
    (and at least three tasks per core, so stragglers even out); adaptive
    execution then merges partitions that turn out small and splits skewed
    join partitions.  Scans are split at the same size.  A 10 TB shuffle
    starts with about 40,000 partitions rather than Spark's 200.
    """
    width = max(3 * total_cores, -(-shuffle_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * PARTITION_BYTES),
    }


def build_session(app: str = "storebridge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster, pass ``scale_conf(...)`` (merged with any other settings) as
    ``conf`` to size partitions for the input.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, whatever the session's default is.

    Processors with several state variables run on no other store.  A stream takes its
    settings when it starts, so the session has its own ones back afterwards.
    """
    wanted = {k: v for k, v in DEFAULT_CONF.items() if k.startswith("spark.sql.streaming.stateStore.")}
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written state.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session may
    lack it; that one gets a private temporary folder.  A cluster session
    without the setting is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="storebridge-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system ``path`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    This cuts lineage: a lost executor recomputes from the written copy, and
    values that depend on partitioning (ranges, row positions) stay fixed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
