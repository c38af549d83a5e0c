"""Session settings for running the jobs at scale.

Only settings the session does not already have are applied, so a cluster's own
configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per scan split.
PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int | None = None, cores: int | None = None) -> dict[str, str]:
    """Adaptive execution with skew handling, scan splits of ``PARTITION_BYTES``, a
    shuffle partition count sized to the input (at least two waves of the cores), and the
    RocksDB state store for long-lived streaming state."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if input_bytes:
        partitions = max(-(-input_bytes // PARTITION_BYTES), 2 * (cores or 1))
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    return settings


def apply_scale_settings(spark: SparkSession, input_bytes: int | None = None, cores: int | None = None) -> dict[str, str]:
    """Apply :func:`scale_settings` where the session has no value; returns what was set."""
    applied = {}
    for key, value in scale_settings(input_bytes, cores).items():
        if spark.conf.get(key, None) in (None, ""):
            try:
                spark.conf.set(key, value)
            except Exception:
                continue
            applied[key] = value
    return applied
