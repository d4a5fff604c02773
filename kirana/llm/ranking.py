"""Keep the best rows of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rows(found: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their rank from 1. Parts of a
    group are ranked first, so that no task gets more than a share of a large
    one."""
    part = F.pmod(F.xxhash64(*found.columns), F.lit(64))
    for keys in ([group, part], [group]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found
