"""What is bought together, and how long stock will last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(lines: DataFrame, products: DataFrame, least: int = 5) -> DataFrame:
    """Pairs of products that share at least ``least`` baskets, with the lift
    over chance. A basket is an order's set of products.

    Products in fewer baskets than that can't be part of a pair, so they
    leave before baskets are paired with themselves. The ``least - 1`` orders
    with most lines aren't: a pair that counts is also in another one, so only
    pairs found there are looked up in them.

    Lines without an order are one more basket, which makes no pairs.
    """
    sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    total = sizes.agg(F.count_if(F.col("size") > 0).alias("n"))  # with its size, so that orders are shuffled once for both
    largest = F.broadcast(sizes.orderBy(F.desc("size"), "order_id").limit(least - 1).select(
        "order_id", F.lit(True).alias("large")))  # least - 1 rows
    baskets = lines.where("order_id is not null").select("order_id", "product_id").distinct()
    unordered = lines.where("order_id is null").select("product_id").distinct()
    known = (baskets.select("product_id").unionAll(unordered)
             .groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least)
             .join(products.select("product_id", "product_name"), "product_id"))
    usual = (baskets.join(known.select("product_id"), "product_id", "left_semi")
             .join(largest, "order_id", "left").where("large is null").drop("large"))
    found = (usual.withColumnRenamed("product_id", "product_a")
             .join(usual.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("n")))
    held = lines.join(largest, "order_id").groupBy("product_id").agg(F.collect_set("order_id").alias("held"))
    for side in ("a", "b"):
        found = found.join(held.toDF(f"product_{side}", f"held_{side}"), f"product_{side}", "left")
    both = F.col("n") + F.coalesce(F.size(F.array_intersect("held_a", "held_b")), F.lit(0))
    pairs = found.select("product_a", "product_b", both.alias("baskets_both")).where(F.col("baskets_both") >= least)
    for side in ("a", "b"):
        pairs = pairs.join(known.toDF(f"product_{side}", f"baskets_{side}", f"name_{side}"), f"product_{side}")
    lift = F.col("baskets_both") * F.col("n").cast("double") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(F.broadcast(total)).select(  # one row
        "product_a", "product_b", "name_a", "name_b", "baskets_a", "baskets_b", "baskets_both", lift.alias("lift"))


def stock_cover(products: DataFrame, orders: DataFrame, lines: DataFrame, days: int = 90) -> DataFrame:
    """For each product, the units sold in the last ``days`` days of orders
    and how many days its stock lasts at that rate."""
    last = orders.agg(F.max("order_date").alias("last"))
    recent = (orders.join(F.broadcast(last))  # one row
              .where((F.col("order_date") > F.date_sub("last", days)) & (F.col("status") != "Cancelled"))
              .select("order_id").distinct())
    sold = (lines.distinct().where("quantity > 0").join(recent, "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    cover = F.try_divide(days * F.greatest("stock_qty", F.lit(0)).cast("double"), F.col("units_sold"))
    return (products.join(sold, "product_id", "left")
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
            .select("product_id", "product_name", "category", "stock_qty", "units_sold",
                    F.when(F.col("stock_qty").isNotNull(), cover).alias("days_left")))


def revenue_by_place(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered revenue per state and city of the buyer, and its share in
    percent. Orders are summed per buyer before they meet the buyers."""
    spent = (orders.where("status = 'Delivered'").groupBy("customer_id")
             .agg(F.sum(F.col("total_amount").cast("decimal(28,2)")).alias("revenue")))
    places = (buyers.select("customer_id", "state", "city").join(spent, "customer_id")
              .groupBy("state", "city").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    total = places.agg(F.sum("revenue").cast("double").alias("total"))
    share = 100 * F.try_divide(F.col("revenue").cast("double"), F.col("total"))
    return places.join(F.broadcast(total)).select("state", "city", "revenue", share.alias("share_pct"))  # one row
