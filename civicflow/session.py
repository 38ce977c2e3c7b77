"""Session settings sized to the input, for runs far larger than one machine.

Spark's defaults (200 shuffle partitions, 128 MB file splits) suit neither a
laptop nor a 100 TB history. :func:`scaled_conf` derives the settings that
matter for these jobs from the input size and the cluster's cores; AQE then
coalesces small shuffle partitions and splits skewed ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scaled_conf(
    input_bytes: int,
    total_cores: int,
    target_partition_mb: int = 256,
    max_split_mb: int = 512,
) -> dict[str, str]:
    """Settings for ``input_bytes`` of Parquet input on ``total_cores`` cores.

    Shuffles start with enough partitions for ``target_partition_mb`` each,
    between two and twenty waves of tasks (more would only multiply map
    output files), and AQE merges the small ones; file splits
    grow with the input so the scan has a few tasks per core, within
    ``max_split_mb``. Streaming state uses RocksDB, which keeps per-key state
    off the JVM heap.
    """
    wanted = math.ceil(input_bytes / (target_partition_mb * MB))
    shuffle = min(20 * total_cores, max(2 * total_cores, wanted))
    split_mb = min(max_split_mb, max(64, math.ceil(input_bytes / (4 * total_cores) / MB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
