"""Sales report jobs over a data folder holding the order store tables.

Each job takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` and returns the report as a DataFrame with the report's own
default parameters. The reference SQL for DuckDB that states each report's
result lives in ``plans/sql/<report>.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import baskets, order_gaps, prices, sales, summaries
from kirana.session import output_dir
from kirana.sources import tables as t


def orders_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_with_status(t.order_headers(spark, data_dir))


def products_above_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.products_above_price(t.products(spark, data_dir))


def customers_joined_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customers_joined_in_state(t.buyers(spark, data_dir))


def active_orders_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.active_orders_between(t.order_headers(spark, data_dir))


def customers_joined_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customers_joined_in_year(t.buyers(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.price_tiers(t.products(spark, data_dir))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_with_customers(t.order_headers(spark, data_dir),
                                       t.buyers(spark, data_dir))


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customers_with_orders(t.buyers(spark, data_dir),
                                       t.order_headers(spark, data_dir))


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_line_details(t.order_headers(spark, data_dir),
                                    t.order_lines(spark, data_dir),
                                    t.products(spark, data_dir))


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.null_key_audit(t.buyers(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.distinct_categories(t.products(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_count(t.order_headers(spark, data_dir))


def delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivered_revenue(t.order_headers(spark, data_dir))


def category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_avg_price(t.products(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_status(t.order_headers(spark, data_dir))


def category_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_price_range(t.products(spark, data_dir))


def categories_above_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.categories_above_avg(t.products(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(t.order_headers(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_lifetime_value(t.buyers(spark, data_dir),
                                         t.order_headers(spark, data_dir))


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_net_revenue(t.order_lines(spark, data_dir),
                                     t.products(spark, data_dir))


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.duplicate_emails(t.buyers(spark, data_dir))


def delivery_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivery_split(t.order_headers(spark, data_dir))


def revenue_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_customer_type(t.buyers(spark, data_dir),
                                          t.order_headers(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.reconcile_order_totals(t.order_headers(spark, data_dir),
                                        t.order_lines(spark, data_dir))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.headline_figures(t.order_headers(spark, data_dir),
                                  t.order_lines(spark, data_dir),
                                  t.products(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.status_share(t.order_headers(spark, data_dir))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.tier_breakdown(t.products(spark, data_dir))


def priciest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.priciest_products(t.products(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_customers(t.buyers(spark, data_dir),
                               t.order_headers(spark, data_dir))


def top_categories_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_categories_by_units(t.order_lines(spark, data_dir),
                                         t.products(spark, data_dir))


def approx_monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_active_buyers(t.order_headers(spark, data_dir))


def repeat_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.repeat_buyer_share(t.order_headers(spark, data_dir))


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_return_rate(t.order_headers(spark, data_dir),
                                      t.order_lines(spark, data_dir),
                                      t.products(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.buyer_cohort_retention(t.buyers(spark, data_dir),
                                        t.order_headers(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.bought_together(t.order_lines(spark, data_dir), t.products(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.stock_cover(t.products(spark, data_dir), t.order_headers(spark, data_dir),
                               t.order_lines(spark, data_dir))


def state_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.revenue_by_place(t.buyers(spark, data_dir), t.order_headers(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_changes(t.order_headers(spark, data_dir), t.order_lines(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.sales_subtotals(t.buyers(spark, data_dir), t.order_headers(spark, data_dir))


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active buyers and order values of the last 30 days for every day. The
    daily summaries are written, so other periods need no orders either."""
    out = output_dir(spark, "daily-summaries", data_dir)
    summaries.daily_summaries(t.order_headers(spark, data_dir)).write.mode("overwrite").parquet(out)
    return summaries.rolling_figures(spark.read.parquet(out))


def order_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For orders whose recorded total is off, the fewest lines that explain it."""
    return order_gaps.order_gap_causes(t.order_headers(spark, data_dir), t.order_lines(spark, data_dir))
