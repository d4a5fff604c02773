"""How the prices charged for products change from sale to sale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.running import with_previous


def price_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each sale at another price than the product's sale before it.

    Sales are the distinct lines with a price above 0 whose order has a date,
    in order of date, order, item and price. An order that was loaded with
    several dates counts from the earliest. Copies of a line follow each other
    in that order and have the same price, so they make no change of their own.
    """
    dates = orders.where("order_date is not null").groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    sales = lines.where("unit_price > 0").select("product_id", "order_id", "item_id", "unit_price").join(dates, "order_id")
    compared = with_previous(sales, ["product_id"], ["order_date", "order_id", "item_id", "unit_price"], "unit_price", "old_price")
    change = 100 * (F.col("unit_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double")
    return compared.where("unit_price != old_price").select(
        "product_id", "order_date", "order_id", "item_id", "old_price", F.col("unit_price").alias("new_price"),
        change.alias("change_pct"))


TRAITS = ["month_start", "status", "state"]
#: All ways to combine the traits.
WAYS = [[c for i, c in enumerate(TRAITS) if way >> i & 1] for way in range(8)]


def _subtotal_of(way: list[str], cell: Callable[[str], Column]) -> Column:
    """The subtotal that a cell, a value of each trait, counts for."""
    return F.struct(F.lit(",".join(way)).alias("grouped_by"), *[
        (cell(c) if c in way else F.lit(None).cast("date" if c == "month_start" else "string")).alias(c) for c in TRAITS])


def _met_in_subtotals(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many distinct keys each subtotal has, as ``name``.

    The cells of a key are gathered first. A key in a single cell, like most
    orders, is counted there and only the counts go on to the subtotals.
    """
    cells = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*TRAITS)).alias("cells"))

    def subtotals(way: list[str]) -> Column:
        return F.array_distinct(F.transform("cells", lambda x: _subtotal_of(way, lambda c: x[c])))

    several = F.flatten(F.array(*[subtotals(way) for way in WAYS]))
    only = F.transform("cells", lambda x: F.struct(F.lit("cell").alias("grouped_by"), *[x[c].alias(c) for c in TRAITS]))
    counts = cells.select(F.explode(F.when(F.size("cells") == 1, only).otherwise(several)).alias("s")).groupBy("s").agg(
        F.count("*").alias(name)).select("s.*", name)
    spread = F.when(F.col("grouped_by") == "cell", F.array(*[_subtotal_of(way, F.col) for way in WAYS])).otherwise(
        F.array(F.struct("grouped_by", *TRAITS)))
    return counts.select(F.explode(spread).alias("s"), name).select("s.*", name)


def sales_subtotals(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, buyers and revenue by month, status and buyer's state, for each
    of the eight ways to combine these.

    ``grouped_by`` names the traits that a row is for. Revenue is added up by
    all three traits before it goes on to the subtotals. Orders and buyers are
    gathered once each, not once for each way.
    """
    each = orders.withColumn("month_start", F.trunc("order_date", "month").cast("date")).join(
        buyers.select("customer_id", "state"), "customer_id", "left")
    revenue = each.groupBy(*TRAITS).agg(F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("revenue")).select(
        F.explode(F.array(*[_subtotal_of(way, F.col) for way in WAYS])).alias("s"), "revenue").select("s.*", "revenue")
    parts = revenue.unionByName(_met_in_subtotals(each, "order_id", "orders"), allowMissingColumns=True).unionByName(
        _met_in_subtotals(each, "customer_id", "buyers"), allowMissingColumns=True)
    # without orders there is no grand total either
    return parts.groupBy("grouped_by", *TRAITS).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("buyers"), F.lit(0)).alias("buyers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")).where("orders > 0")
