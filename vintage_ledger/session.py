"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive query execution rather than on hand-set partition
counts: AQE coalesces small shuffle partitions, splits skewed ones in joins
and in the rebalanced ledger writes, and turns a join side into a broadcast
only when its measured size is below the threshold.  ``cluster_settings``
gives the values to start from; ``shuffle_partitions`` sizes the initial
shuffle so that, before coalescing, a partition holds about the advisory
size.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions(shuffle_bytes: int, partition_bytes: int = ADVISORY_PARTITION_BYTES) -> int:
    """Initial shuffle partition count for an expected shuffle volume."""
    return max(200, math.ceil(shuffle_bytes / partition_bytes))


def cluster_settings(shuffle_bytes: int | None = None) -> dict[str, str]:
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }
    if shuffle_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(shuffle_bytes))
    return settings


def apply_cluster_settings(spark: SparkSession, shuffle_bytes: int | None = None) -> None:
    """Set the cluster settings on a running session (SQL settings take effect at once)."""
    for key, value in cluster_settings(shuffle_bytes).items():
        spark.conf.set(key, value)
