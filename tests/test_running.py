"""Running sums per group match a window, also when one group dominates."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana.operators.running import running_totals


def test_running_totals_match_window_with_a_hot_key(spark):
    # key 7 holds most rows, so range partitioning spreads it over partitions
    df = (spark.range(0, 5000)
          .select(F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 13).alias("k"),
                  F.col("id").alias("t"),
                  F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("v")))
    got = running_totals(df, ["k"], ["t"], {"s": F.col("v")}, partitions=6)
    earlier = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.coalesce(F.sum("v").over(earlier), F.lit(0)))
    assert got.select("k", "t", "v", "s").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_null_keys_and_large_ids_survive(spark):
    big = 2**53 + 1
    rows = [(None, 1, big), (None, 2, None), (7, 1, big + 2), (7, 2, 5)]
    df = spark.createDataFrame(rows, "k long, o long, id long")
    got = sorted(((r.k, r.o, r.id, r.before) for r in
                  running_totals(df, ["k"], ["o"], {"before": F.lit(1)}, partitions=3).collect()), key=repr)
    assert got == sorted([(None, 1, big, 0), (None, 2, None, 1), (7, 1, big + 2, 0), (7, 2, 5, 1)], key=repr)
