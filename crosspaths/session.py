"""SparkSession setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These must be set before the session starts.
_STARTUP_CONFIG = {
    # Recording the Python call site of every expression costs more than planning small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across iterations and micro-batches, which repeat the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These apply unless overridden by the cluster or the caller.
_DEFAULT_CONFIG = {
    # Split skewed join partitions from hub stations, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every message ID, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_FILE_BYTES_PER_TASK = 8 << 20
_MOST_TASKS = 20_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session sized for sample data and tests."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(512 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("crosspaths", {**local_config, **(settings or {})})


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured shuffle partition count, for small inputs that will fan out."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes, based on its input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a shuffle partition count from the input size so each partition fits in memory."""
    n_partitions = _estimated_bytes(df) // _FILE_BYTES_PER_TASK
    # Spark greatly overestimates the size of joins and of sources not backed by files.
    if n_partitions > _MOST_TASKS:
        return shuffle_partitions(df)
    return max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)
