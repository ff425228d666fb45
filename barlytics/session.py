"""Spark session setup for the CLI and scripts. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many stages exceed the default of 100 entries, forcing Spark to recompile the same code in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned to use every core, even for inputs of a few megabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("barlytics")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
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
