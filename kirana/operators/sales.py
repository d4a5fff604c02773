"""Sales questions over the order store.

Every function takes and returns DataFrames; parameters default to the
values the store's reports use. Rows count as given (repeated rows
included) unless a function says otherwise.

Scale notes that apply throughout:

* Aggregates that feed a join are computed before the join (the
  dimension side has a unique key), so the join sees one row per key and a
  hot buyer or product collapses in the map-side partial aggregate.
* No join is hinted. Adaptive execution measures the dimension side at
  run time and broadcasts it only below
  ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise a
  sort-merge join runs, with skewed partitions split.
* Date predicates are written as ranges on the raw column so they reach
  the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.money import MONEY, NET, exact_mean, line_net, round_money
from kirana.functions.text import full_name


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# --- filters ---------------------------------------------------------------

def orders_with_status(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and spaces matter)."""
    return orders.where(F.col("status") == F.lit(status))


def products_above_price(products: DataFrame, category: str = "Electronics",
                         price: float = 2000) -> DataFrame:
    """Products of one category priced strictly above ``price``."""
    return (products
            .where((F.col("category") == F.lit(category))
                   & (F.col("unit_price") > F.lit(price)))
            .select("product_id", "product_name", "brand", "unit_price"))


def customers_joined_in_state(buyers: DataFrame, state: str = "Shaluila",
                              start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Buyers of one state who joined between ``start`` and ``end`` inclusive."""
    return (buyers
            .where((F.col("state") == F.lit(state))
                   & F.col("join_date").between(F.lit(_date(start)), F.lit(_date(end))))
            .select("customer_id", "first_name", "last_name", "city", "join_date"))


def active_orders_between(orders: DataFrame, start="2024-08-10",
                          end="2024-08-25") -> DataFrame:
    """Orders in a closed date range whose status is not exactly Cancelled."""
    return (orders
            .where(F.col("order_date").between(F.lit(_date(start)), F.lit(_date(end)))
                   & (F.col("status") != F.lit("Cancelled")))
            .select("order_id", "order_date", "status", "total_amount"))


def customers_joined_in_year(buyers: DataFrame, year: int = 2024) -> DataFrame:
    """Buyers who joined in ``year``, as a half-open range the scan can use."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return buyers.where((F.col("join_date") >= F.lit(start))
                        & (F.col("join_date") < F.lit(end)))


def price_tier(price, low: float = 1000, high: float = 3000):
    """Budget below ``low``, Mid-Range from ``low`` to ``high``, else Premium.

    A null price falls through to Premium.
    """
    price = F.col(price) if isinstance(price, str) else price
    return (F.when(price < F.lit(low), F.lit("Budget"))
            .when(price.between(F.lit(low), F.lit(high)), F.lit("Mid-Range"))
            .otherwise(F.lit("Premium")))


def price_tiers(products: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    """Every product with its price tier."""
    return products.select("product_id", "product_name", "unit_price",
                           price_tier("unit_price", low, high).alias("price_tier"))


# --- joins -----------------------------------------------------------------

def orders_with_customers(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders paired with their buyer's name; orders without a buyer drop out."""
    names = buyers.select("customer_id", "first_name", "last_name")
    return (orders.join(names, "customer_id", "inner")
            .select("order_id", "order_date", "first_name", "last_name",
                    "total_amount"))


def customers_with_orders(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each buyer with each of their orders; buyers without orders keep one row.

    Written as an inner join plus the buyers that have no order (an anti
    join against the distinct ordering customers) instead of a left join:
    adaptive execution can split a skewed key (one account placing a large
    share of orders) on either side of an inner join, but not on the
    non-preserved side of an outer join.
    """
    names = buyers.select("customer_id", "first_name", "last_name")
    placed = orders.select("customer_id", "order_id", "order_date", "status")
    paired = names.join(placed, "customer_id", "inner")
    ordering = placed.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    lonely = (names.join(ordering, "customer_id", "left_anti")
              .select("customer_id", "first_name", "last_name",
                      F.lit(None).cast("bigint").alias("order_id"),
                      F.lit(None).cast("date").alias("order_date"),
                      F.lit(None).cast("string").alias("status")))
    return paired.select(*lonely.columns).unionByName(lonely)


def order_line_details(orders: DataFrame, lines: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Order lines with the product name and the line's own price and discount.

    Each order header row pairs with the lines of its order id, so an id
    loaded twice shows its lines twice.
    """
    return (lines.select("order_id", "item_id", "product_id", "quantity",
                         "unit_price", "discount_pct")
            .join(orders.select("order_id"), "order_id", "inner")
            .join(products.select("product_id", "product_name"), "product_id", "inner")
            .select("order_id", "item_id", "product_name", "quantity",
                    "unit_price", "discount_pct"))


# --- aggregates ------------------------------------------------------------

def null_key_audit(buyers: DataFrame) -> DataFrame:
    """Null counts of customer_id, email and city; all null on an empty table."""
    def nulls(c):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")
    return buyers.agg(nulls("customer_id").alias("null_customer_id"),
                      nulls("email").alias("null_email"),
                      nulls("city").alias("null_city"))


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct category values, compared exactly, ascending with null first."""
    return (products.select("category").distinct()
            .orderBy(F.asc_nulls_first("category")))


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def delivered_revenue(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Sum of recorded totals of orders in ``status``; null when none."""
    return (orders.where(F.col("status") == F.lit(status))
            .agg(F.sum("total_amount").cast(MONEY).alias("delivered_revenue")))


def category_avg_price(products: DataFrame) -> DataFrame:
    """Mean catalogue price per category, rounded from the exact mean."""
    return (products.groupBy("category")
            .agg(F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n"))
            .select("category",
                    round_money(exact_mean(F.col("_sum"), F.col("_n"))).alias("avg_unit_price"))
            .orderBy(F.desc_nulls_last("avg_unit_price"), F.asc_nulls_first("category")))


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Row count and summed total per exact status value."""
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast(MONEY).alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("status")))


def category_price_range(products: DataFrame) -> DataFrame:
    """Highest and lowest catalogue price per category."""
    return (products.groupBy("category")
            .agg(F.max("unit_price").alias("max_price"),
                 F.min("unit_price").alias("min_price")))


def categories_above_avg(products: DataFrame, price: float = 2000) -> DataFrame:
    """Categories whose exact mean price is strictly above ``price``.

    The test compares the sum with ``price`` times the count, so a mean of
    2000.004 qualifies even though it prints as 2000.00.
    """
    from decimal import Decimal
    threshold = F.lit(Decimal(str(price)))
    return (products.groupBy("category")
            .agg(F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n"))
            .where(F.col("_sum") > threshold * F.col("_n").cast("decimal(20,0)"))
            .select("category",
                    round_money(exact_mean(F.col("_sum"), F.col("_n"))).alias("avg_price")))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue per month number, merging years; null dates group."""
    return (orders.groupBy(F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(MONEY).alias("revenue"))
            .orderBy(F.asc_nulls_first("month")))


def customer_lifetime_value(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per buyer row: name, premium flag, order count and total spend.

    Orders are summed per customer before the join, so the join sees one
    row per buyer id however many orders a buyer placed.
    """
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.sum("total_amount").alias("lifetime_value")))
    return (buyers.select("customer_id", "first_name", "last_name", "is_premium")
            .join(per_customer, "customer_id", "left")
            .select("customer_id",
                    full_name("first_name", "last_name").alias("customer"),
                    "is_premium",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.col("lifetime_value").cast(MONEY).alias("lifetime_value")))


def product_net_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Summed discounted line amounts per product that has lines.

    Products that share a name stay apart because the grouping key is the
    product id.
    """
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum(line_net("quantity", "unit_price", "discount_pct"))
                        .alias("net_revenue")))
    return (products.select("product_id", "product_name", "category")
            .join(per_product, "product_id", "inner")
            .select("product_id", "product_name", "category",
                    F.col("net_revenue").cast(NET).alias("net_revenue")))


def duplicate_emails(buyers: DataFrame) -> DataFrame:
    """Emails (exact text, null as one group) on more than one buyer row."""
    return (buyers.groupBy("email").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def delivery_split(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Delivered against other non-null statuses, as two counts in one row."""
    s = F.col("status")
    return orders.agg(
        F.sum(F.when(s == F.lit(status), 1).otherwise(0)).cast("bigint").alias("delivered_count"),
        F.sum(F.when(s.isNotNull() & (s != F.lit(status)), 1).otherwise(0))
        .cast("bigint").alias("not_delivered_count"))


def revenue_by_customer_type(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders and revenue per premium flag (true, false and null).

    Orders are first summed per (customer, order id) so the join and the
    distinct count work on one row per order.
    """
    per_order = (orders.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.sum("total_amount").alias("_amount")))
    paired = per_order.join(buyers.select("customer_id", "is_premium"),
                            "customer_id", "inner")
    return (paired.groupBy("is_premium")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("_amount").cast(MONEY).alias("total_revenue"))
            .select("is_premium",
                    F.when(F.col("is_premium"), F.lit("Premium"))
                    .otherwise(F.lit("Standard")).alias("customer_type"),
                    "orders", "total_revenue"))


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recorded total against the total computed from the order's lines.

    One row per distinct (order_id, total_amount) among header rows that have
    lines. Identical header rows pair with every line each, so a group of
    ``n`` identical rows counts each line ``n`` times; that is computed as
    ``n`` times the per-order line sum instead of materialising the pairs.
    """
    per_order = (lines.groupBy("order_id")
                 .agg(F.sum(line_net("quantity", "unit_price", "discount_pct"))
                      .alias("_net")))
    headers = (orders.groupBy("order_id", "total_amount")
               .agg(F.count(F.lit(1)).alias("_copies")))
    return (headers.join(per_order, "order_id", "inner")
            .select("order_id",
                    F.col("total_amount").alias("recorded_total"),
                    round_money(F.col("_net") * F.col("_copies").cast("decimal(20,0)"))
                    .alias("calculated_total")))


def headline_figures(orders: DataFrame, lines: DataFrame, products: DataFrame,
                     status: str = "Delivered") -> DataFrame:
    """One row of headline figures from three tables.

    Each table is reduced to one row by its own partial aggregate (the
    discounted lines first per product, which gives both the distinct
    product count and the line count without a distinct-aggregate
    expansion); the three one-row results are stacked and folded into one
    row, so no join or cross join is needed.
    """
    o = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.when(F.col("status") == F.lit(status), F.col("total_amount")))
        .cast(MONEY).alias("delivered_revenue"))
    p = products.agg(round_money(exact_mean(F.sum("unit_price"), F.count("unit_price")))
                     .alias("avg_product_price"))
    d = (lines.where(F.col("discount_pct") > 0).groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("_n"))
         .agg(F.count(F.lit(1)).alias("discounted_products"),
              F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("discounted_lines")))
    names = ["total_orders", "delivered_revenue", "avg_product_price",
             "discounted_products", "discounted_lines"]
    stacked = (o.unionByName(p, allowMissingColumns=True)
               .unionByName(d, allowMissingColumns=True))
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def status_share(orders: DataFrame) -> DataFrame:
    """Each exact status value as a percentage of all order rows.

    The total comes from a window over the already grouped rows (one per
    distinct status), not over the order rows.
    """
    grouped = orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return grouped.select("status", "order_count",
                          (F.lit(100.0) * F.col("order_count") / total).alias("share_pct"))


def tier_breakdown(products: DataFrame, low: float = 1000, high: float = 3000,
                   names: int = 5) -> DataFrame:
    """Product count per price tier and the names of its cheapest products.

    The cheapest names come from a row-number filter that Spark turns into
    a per-partition top-k before the shuffle, so a tier never gathers all of
    its products in one task.
    """
    tiered = products.select("product_id", "product_name", "unit_price",
                             price_tier("unit_price", low, high).alias("price_tier"))
    counts = tiered.groupBy("price_tier").agg(F.count(F.lit(1)).alias("product_count"))
    order = Window.partitionBy("price_tier").orderBy(
        F.asc_nulls_last("unit_price"), F.asc("product_id"))
    cheapest = (tiered.withColumn("_rank", F.row_number().over(order))
                .where(F.col("_rank") <= names)
                .groupBy("price_tier")
                .agg(F.sort_array(F.collect_list(
                    F.struct("_rank", "product_name"))).alias("_top")))
    return (counts.join(cheapest, "price_tier", "left")
            .select("price_tier", "product_count",
                    F.transform("_top", lambda s: s["product_name"]).alias("cheapest_names")))


def priciest_products(products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-priced products, ties to the lower product id."""
    return (products.where(F.col("unit_price").isNotNull())
            .orderBy(F.desc("unit_price"), F.asc("product_id"))
            .limit(n)
            .select("product_id", "product_name", "category", "unit_price"))


def top_customers(buyers: DataFrame, orders: DataFrame, status: str = "Delivered",
                  n: int | None = None) -> DataFrame:
    """Buyers ranked by the summed totals of their delivered orders."""
    spent = (orders.where(F.col("status") == F.lit(status))
             .groupBy("customer_id")
             .agg(F.sum("total_amount").alias("total_spent")))
    ranked = (buyers.select("customer_id", "first_name", "last_name")
              .join(spent, "customer_id", "inner")
              .select("customer_id",
                      full_name("first_name", "last_name").alias("customer"),
                      F.col("total_spent").cast(MONEY).alias("total_spent"))
              .orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")))
    return ranked.limit(n) if n else ranked


def top_categories_by_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product category, highest first.

    Units are summed per product before the join and per category after it.
    """
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    return (per_product.join(products.select("product_id", "category"),
                             "product_id", "inner")
            .groupBy("category")
            .agg(F.sum("_units").cast("bigint").alias("units_sold"))
            .orderBy(F.desc_nulls_last("units_sold"), F.asc_nulls_first("category")))


def monthly_active_buyers(orders: DataFrame, rsd: float = 0.01,
                          exact_below: int = 100) -> DataFrame:
    """Distinct buyers per calendar month, estimated, and order rows exactly.

    The estimate is a HyperLogLog++ sketch per month (mergeable, so the
    aggregate stays partial before the shuffle). Months whose estimate is
    small are recounted exactly: they hold few distinct buyers, so the
    exact distinct count of those months is cheap, and small counts come
    out exact instead of approximately right.
    """
    month = F.trunc("order_date", "month").cast("date").alias("month_start")
    dated = orders.where(F.col("order_date").isNotNull()).select(month, "customer_id")
    sketch = (dated.groupBy("month_start")
              .agg(F.approx_count_distinct("customer_id", rsd).alias("_approx"),
                   F.count(F.lit(1)).alias("order_rows")))
    # 2x margin: with a 1% standard error no month of fewer than
    # ``exact_below`` buyers is estimated at twice that.
    small = sketch.where(F.col("_approx") < 2 * exact_below).select("month_start")
    exact = (dated.join(F.broadcast(small), "month_start", "left_semi")
             .groupBy("month_start").agg(F.count_distinct("customer_id").alias("_exact")))
    return (sketch.join(exact, "month_start", "left")
            .select("month_start",
                    F.coalesce("_exact", "_approx").cast("bigint").alias("active_buyers"),
                    "order_rows"))


def repeat_buyer_share(orders: DataFrame, status: str = "Delivered") -> DataFrame:
    """Per month: buyers with a delivered order, those with two or more, and
    the repeat share in percent.

    Orders are counted per (month, buyer) first -- a partial aggregate, so
    a buyer with a large share of orders is one row per task -- and then
    per month.
    """
    month = F.trunc("order_date", "month").cast("date").alias("month_start")
    per_buyer = (orders.where((F.col("status") == F.lit(status))
                              & F.col("order_date").isNotNull()
                              & F.col("customer_id").isNotNull())
                 .groupBy(month, "customer_id").agg(F.count(F.lit(1)).alias("_orders")))
    return (per_buyer.groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_share_pct",
                        F.lit(100.0) * F.col("repeat_buyers") / F.col("buyers")))


def category_return_rate(orders: DataFrame, lines: DataFrame, products: DataFrame,
                         statuses: tuple[str, ...] = ("Returned", "Refunded")) -> DataFrame:
    """Units sold and units whose order came back, per product category.

    A line counts as returned when any header row of its order has one of
    ``statuses`` (exact text). Orders are reduced to one flag per order id,
    lines to sums per (product, flag) and only then joined with the
    catalogue, so the best-selling product is one row per task before any
    join. Lines without a product drop out; null quantities are skipped.
    """
    returned = (orders.groupBy("order_id")
                .agg(F.max(F.col("status").isin(list(statuses)).cast("int")).alias("_ret")))
    per_product = (lines.join(returned, "order_id", "left")
                   .groupBy("product_id")
                   .agg(F.sum("quantity").alias("_units"),
                        F.sum(F.when(F.col("_ret") == 1, F.col("quantity"))).alias("_returned")))
    per_category = (per_product.join(products.select("product_id", "category"), "product_id")
                    .groupBy("category")
                    .agg(F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
                         F.coalesce(F.sum("_returned"), F.lit(0)).cast("bigint")
                         .alias("returned_units")))
    return per_category.withColumn(
        "return_rate_pct",
        F.when(F.col("units") > 0, F.lit(100.0) * F.col("returned_units") / F.col("units")))


def buyer_cohort_retention(buyers: DataFrame, orders: DataFrame,
                           horizons: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Per month of joining: buyers who joined, and the share still ordering
    ``k`` months later (an order dated in the month ``k`` months after the
    join month or later), for each ``k`` in ``horizons``.

    Orders are reduced to each customer's latest order month first (a
    partial aggregate, so a heavy buyer is one row per task), then joined
    with the buyers.
    """
    last = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.trunc(F.max("order_date"), "month").alias("_last_month")))
    cohort = (buyers.where(F.col("join_date").isNotNull())
              .select("customer_id", F.trunc("join_date", "month").cast("date").alias("cohort_month"))
              .join(last, "customer_id", "left")
              .withColumn("_months", F.months_between("_last_month", "cohort_month").cast("int")))
    aggs = [F.count(F.lit(1)).alias("buyers")]
    for k in horizons:
        aggs.append((F.lit(100.0) * F.count(F.when(F.col("_months") >= k, 1))
                     / F.count(F.lit(1))).alias(f"retained_{k}m_pct"))
    return cohort.groupBy("cohort_month").agg(*aggs)
