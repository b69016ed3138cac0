"""Partition sizing for large clusters."""

from storebridge.session import PARTITION_BYTES, scale_conf

TB = 1024 ** 4


def test_width_follows_the_shuffle_size():
    conf = scale_conf(total_cores=8000, shuffle_bytes=10 * TB)
    width = int(conf["spark.sql.shuffle.partitions"])
    assert width == 10 * TB // PARTITION_BYTES == 40960
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(width)
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == PARTITION_BYTES


def test_small_shuffles_still_give_every_core_work():
    conf = scale_conf(total_cores=8000, shuffle_bytes=1)
    assert int(conf["spark.sql.shuffle.partitions"]) == 24000


def test_partial_partitions_round_up():
    conf = scale_conf(total_cores=1, shuffle_bytes=PARTITION_BYTES * 5 + 1)
    assert int(conf["spark.sql.shuffle.partitions"]) == 6
