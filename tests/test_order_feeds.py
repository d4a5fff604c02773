"""Order feed, buyer merging and basket reports against their reference SQL."""

import datetime as dt

import pytest

from kirana.operators import feeds
from kirana.plans import listing_reports, order_feeds, sales_reports

JOBS = [order_feeds.order_raw_to_store, order_feeds.order_feed_load, order_feeds.order_feed_merge, order_feeds.merge_duplicate_buyers,
        order_feeds.order_feed_history, order_feeds.order_feed_quality, listing_reports.missing_report,
        sales_reports.products_bought_together, sales_reports.stock_cover, sales_reports.state_revenue_share]


def test_feed_values_by_hand(spark):
    """Made-up feed rows with one kind of value each."""
    from kirana.operators.feeds import latest_states, typed_orders
    rows = [(1, " 7 ", "1", "2025-01-02", "Shipped", "10.005"), (2, "7.0", "ID-1", "2025-02-30", "shipped", "10,00"),
            (3, "99999999999999999999", "", "02/01/2025", "", "-1"), (4, "7", "+1", "2025-01-02", "Shipped", "10.01"),
            (5, "7", "1", "2025-01-02", "Delivered", "1.00499999999999999"), (6, "7", "1", "2025-01-02", "Shipped", "10.01"),
            (7, None, None, None, None, "99999999999")]
    df = spark.createDataFrame(rows, "row_no long, order_id string, customer_id string, order_date string, status string, total_amount string")
    typed = typed_orders(df)
    assert {r.row_no: r.faults for r in typed.collect()} == {
        1: "", 2: "order_id,customer_id,order_date,status,total_amount",
        3: "order_id,customer_id,order_date,status,total_amount", 4: "", 5: "", 6: "",
        7: "order_id,customer_id,order_date,status,total_amount"}
    last = latest_states(typed.where("accepted")).collect()
    # rows 4 and 6 repeat row 1, so row 5 is the latest state
    assert [(r.order_id, r.status, str(r.total_amount)) for r in last] == [(7, "Delivered", "1.00")]


def test_line_breaks_are_not_spaces(spark):
    from kirana.operators.feeds import typed_orders
    row = (1, "7\n", "1\n", "2025-01-02\n", "Shipped\n", "10.5\n")
    df = spark.createDataFrame([row], "row_no long, order_id string, customer_id string, order_date string, status string, total_amount string")
    assert typed_orders(df).first().faults == "order_id,customer_id,order_date,status,total_amount"


def test_gaps_between_row_numbers(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [(n,) for n in (3, 10, 11, 25_000, 8 * 10**15, 8 * 10**15 + 20_000)]
    sent = [(5, start), (11, start + dt.timedelta(1)), (8 * 10**15 - 5, None), (8 * 10**15 + 1, start + dt.timedelta(2))]
    got = feeds.with_arrival(spark.createDataFrame(rows, "row_no long"),
                             spark.createDataFrame(sent, "first_row_no long, received_at timestamp"))
    days = {r.row_no: r.received_at and (r.received_at - start).days for r in got.collect()}
    assert days == {3: None, 10: 0, 11: 1, 25_000: 1, 8 * 10**15: None, 8 * 10**15 + 20_000: 2}


def test_feed_rows_are_spread_before_they_are_compared(spark):
    accepted = spark.range(9).selectExpr("id as row_no", "id % 3 as order_id", "1L as customer_id", "date'2025-01-02' as order_date",
                                         "'Shipped' as status", "cast(1 as decimal(12,2)) as total_amount")
    latest = feeds.latest_states(accepted)
    assert latest.count() == 3
    steps = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()[::-1]
    first = {step: next(i for i, line in enumerate(steps) if step in line) for step in ("Exchange", "HashAggregate")}
    assert first["Exchange"] < first["HashAggregate"]
