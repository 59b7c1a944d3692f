"""Deduplicate rows by key, keeping one copy or version of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each value of ``keys``, ordered by ``order_by``.

    Spark pushes the rank limit down to each map task, so even a skewed key shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where("rank = 1").drop("rank")
