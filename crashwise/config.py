"""Recommended Spark settings for running the jobs at scale.

The session belongs to the caller; deployments pass these to
`SparkSession.builder.config(...)` or `spark-submit --conf`.
"""

from __future__ import annotations

import math

# Target size of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 << 20


def recommended_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a job reading about `input_bytes` on `total_cores` executor cores.

    Shuffle partitions start at the larger of 3 x cores and input / 128 MB, so
    no partition has to hold much more than the advisory size; adaptive
    execution then coalesces small partitions, splits skewed join partitions
    and turns joins into broadcasts only when a side is measured to be small.
    """
    partitions = max(3 * total_cores, math.ceil(input_bytes / ADVISORY_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
