"""Running sums within groups that stay parallel when one group is huge.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task. When one key holds a large share of the rows (a best-selling
product), that task does all the work. ``running_totals`` gives the same
"sum over earlier rows of my group" without that funnel:

1. rows are range-partitioned on (keys, order), so a hot key is spread over
   many consecutive ranges, and each row notes its range;
2. a window per range and key computes running sums inside each range;
3. per (range, key) totals -- at most one row per key and range -- are
   turned into offsets with a small window over the ranges, and joined back.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, keys: list[str], order: list[str],
                   values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, for each ``name -> value``, the sum of ``value`` over the rows of
    the same ``keys`` that come earlier in ``order`` (current row excluded).

    Values are integers; nulls count as 0. Rows with null keys form groups
    like others. ``order`` must be unique within a key for the result to be
    well defined.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # without a given number, adaptive execution joins neighbouring small ranges
    parts = [partitions] if partitions else []
    amounts = {f"_v_{n}": F.coalesce(v.cast("bigint"), F.lit(0)) for n, v in values.items()}
    # the ranges come from a sample, so they are fixed on disk before use
    ranged = (df.withColumns(amounts).repartitionByRange(*parts, *[F.col(c) for c in (*keys, *order)])
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *keys).agg(*[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in values])
    offsets = totals.select(
        F.col("_range").alias("_of_range"), *[F.col(k).alias(f"_of_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_v_{n}").over(earlier), F.lit(0)).alias(f"_off_{n}") for n in values])
    local = ranged.withColumns({f"_in_{n}": F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)) for n in values})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys],
                  F.col("_range") == F.col("_of_range"))
    return local.join(offsets, same).select(
        *df.columns, *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(n) for n in values])


def with_previous(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``, the ``value`` of the row just before in ``order`` among
    those with the same ``keys``; null for the first one.

    Like ``running_totals``, this splits a large group over many ranges. As
    the ranges follow the keys and the order, only the last row of a range can
    come just before a row of a later one.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the ranges come from a sample, so they are fixed on disk before use
    ranged = (df.repartitionByRange(parts, *keys, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    held = F.struct(F.col(value).alias("value"))  # so that a null value isn't taken for a missing row
    group = F.struct(*keys)
    inside = Window.partitionBy("_range", *keys).orderBy(*order)
    last = F.max_by(F.struct(group.alias("group"), held.alias("held")), F.struct(*keys, *order))
    carried = ranged.groupBy("_range").agg(last.alias("_last")).select(
        F.col("_range").alias("_of_range"), F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    local = ranged.withColumn("_before", F.lag(held).over(inside))
    before = F.coalesce("_before", F.when(F.col("_carried.group").eqNullSafe(group), F.col("_carried.held")))
    return (local.join(F.broadcast(carried), F.col("_range") == F.col("_of_range"))  # one row per range
            .select(*df.columns, before["value"].alias(name)))
