"""Each sales report matches its reference SQL on the small and the odd tables."""

import datetime as dt
from decimal import Decimal

import pytest

from kirana.operators import prices
from kirana.plans import sales_reports
from kirana.plans.sql import reference_sql

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = [
    "orders_with_status", "products_above_price", "customers_joined_in_state",
    "active_orders_between", "customers_joined_in_year", "price_tiers",
    "orders_with_customers", "customers_with_orders", "order_line_details",
    "null_key_audit", "distinct_categories", "order_count", "delivered_revenue",
    "category_avg_price", "revenue_by_status", "category_price_range",
    "categories_above_avg", "monthly_sales", "customer_lifetime_value",
    "product_net_revenue", "duplicate_emails", "delivery_split",
    "revenue_by_customer_type", "reconcile_order_totals", "headline_figures",
    "status_share", "tier_breakdown", "priciest_products", "top_customers",
    "top_categories_by_units", "repeat_buyer_share", "category_return_rate",
    "buyer_cohort_retention",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_reference(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(getattr(sales_reports, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), reference_sql(name))
    assert_same_rows(got, want, f"{name} on {which}")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monthly_active_buyers_close_to_exact(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["month_start"]: (r["active_buyers"], r["order_rows"])
           for r in sales_reports.approx_monthly_active_buyers(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        "SELECT date_trunc('month', order_date)::DATE, COUNT(DISTINCT customer_id), COUNT(*) "
        "FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    within = 0
    for month, buyers, rows in exact:
        approx, got_rows = got[month]
        assert got_rows == rows
        if buyers < 100:
            assert approx == buyers
        within += abs(approx - buyers) <= 0.05 * buyers
    assert within >= 0.95 * len(exact)


def test_subtotals_read_each_order_once(spark):
    day = dt.date(2024, 1, 5)
    orders = [(1, 7, day, "Pending", Decimal(10)), (1, 7, day, "Delivered", Decimal(10)), (2, 7, dt.date(2024, 2, 1), None, None), (3, 9, None, "Pending", Decimal(5))]
    got = prices.sales_subtotals(
        spark.createDataFrame([(7, "Ashri")], "customer_id long, state string"),
        spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)"))
    found = {(r.grouped_by, r.month_start, r.status, r.state): (r.orders, r.buyers, r.revenue) for r in got.collect()}
    assert found["", None, None, None] == (3, 2, 25)
    assert found["status", None, "Pending", None] == (2, 2, 15)
    assert found["status", None, None, None] == (1, 1, None)
    assert found["month_start,state", dt.date(2024, 1, 1), None, "Ashri"] == (1, 1, 20)
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()
