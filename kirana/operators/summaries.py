"""Daily summaries of orders that answer questions about any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches. Distinct counts are off by under 2% as a rule,
#: quantiles by under 1% of the rows.
DISTINCT_BITS, QUANTILE_SIZE = 13, 500
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_summaries(orders: DataFrame) -> DataFrame:
    """One row per day: the number of orders, and sketches of the distinct
    buyers and of the order values, which can be merged."""
    return orders.where("order_date is not null").groupBy(F.col("order_date").alias("day")).agg(
        F.count("*").alias("order_rows"), F.count("total_amount").alias("amounts"),
        F.hll_sketch_agg("customer_id", DISTINCT_BITS).alias("buyers"),
        F.kll_sketch_agg_double(F.col("total_amount").cast("double"), QUANTILE_SIZE).alias("amount_sketch"))


def rolling_figures(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each day, estimates for the ``days`` days that end with it, from
    daily summaries alone."""
    asked = summaries.select("day")
    each = summaries.withColumnRenamed("day", "of_day").withColumn(
        "day", F.explode(F.sequence("of_day", F.date_add("of_day", days - 1))))
    merged = each.join(asked, "day", "left_semi").groupBy("day").agg(
        F.sum("order_rows").alias("order_rows"), F.sum("amounts").alias("amounts"), F.hll_union_agg("buyers").alias("buyers"),
        F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("amount_sketch"))).alias("amount_sketch"))
    quartiles = [F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_sketch", F.lit(share))).alias(name)
                 for name, share in QUARTILES.items()]
    return merged.select("day", "order_rows", F.hll_sketch_estimate("buyers").alias("active_buyers"), *quartiles)
