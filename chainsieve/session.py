"""SparkSession setup, and the two size thresholds used to select execution strategies."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.chainsieve.broadcastBytes"
TASK_ROWS_KEY = "spark.chainsieve.taskRows"

# These settings do not affect results; the jobs can run in any session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``extra_conf`` on top of the default settings."""
    builder = SparkSession.builder.appName("chainsieve").config(
        map={**STARTUP_SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in uncompressed bytes, for broadcasting a table or model."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops Spark from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
