"""SparkSession configuration. The library works with any session; the CLI creates its own."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Load and file timestamps are stored without a time zone, so all applications must agree on one.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small shuffle partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cap partition discovery parallelism to avoid one listing task per partition directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_spark_session(app_name: str, web_ui: bool = False) -> SparkSession:
    """Get or create a session, applying the library's defaults to any unset config keys.

    The Spark UI is off by default because it exposes the config, including the database URL.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )
    for name, value in _DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
