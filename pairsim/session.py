"""SparkSession creation and configuration helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One job generates more classes than the default cache size of 100, so repeated steps would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("pairsim").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, cores(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition and core counts, used to size salt ranges and hash buckets."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY)), cores(spark)
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], keep_chosen: bool = True
) -> Iterator[None]:
    """Temporarily apply settings that Spark reads only when an operation starts.

    Values already set on the session take precedence unless `keep_chosen` is False.
    """
    with _conf_lock:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        overridden_keys = [
            key
            for key, value in original_conf.items()
            if value is None or not keep_chosen
        ]
        for key in overridden_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in overridden_keys:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])
