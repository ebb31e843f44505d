"""Recommended Spark session configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for sessions that the jobs create. None of them affect the results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Netted charges shuffle few bytes but are expensive per row, so keep more tasks on small runs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Reduce overhead on wide plans: capturing each expression's Python call site, formatting the
    # plan after each stage, and recompiling classes evicted from the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder(app_name: str = "wardledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The master is left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
