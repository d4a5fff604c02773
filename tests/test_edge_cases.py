"""Edge cases: files split across tasks, tier bounds, half cents, empty tables."""

import csv
import datetime as dt
import io
from decimal import Decimal as D

from kirana.operators import sales
from kirana.plans import listing_loads
from kirana.sources.delimited import raw_lines


def test_lines_and_quoted_records_across_many_splits(spark, tmp_path):
    # a made-up export file, big enough to be cut into many small splits,
    # with records whose quoted field spans lines
    rows = ["id\ttitle\tprice"]
    for i in range(400):
        if i % 37 == 5:
            rows.append(f'{i}\t"two\nline {i}"\t{i}')
        elif i % 41 == 7:
            rows.append(f'{i}\t"tab\there ""q"""\t{i}')
        else:
            rows.append(f"{i}\ttitle {i}\t{i}")
    text = "\n".join(rows) + "\n"
    root = tmp_path / "exports" / "e1"
    root.mkdir(parents=True)
    (root / "big.csv").write_text(text, encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = listing_loads.folder_listing_load(spark, str(tmp_path / "exports"))
        got_rows = sorted((r["line_no"], r["id"], r["title"], r["price"]) for r in got.collect())
        lines = raw_lines(spark, str(tmp_path / "exports"), "*.csv")
        splits = lines.select("block").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    reader = csv.reader(io.StringIO(text), delimiter="\t")
    want, last = [], 0
    for i, record in enumerate(reader):
        start, last = last + 1, reader.line_num
        if i:
            want.append((start, *record))
    assert got_rows == sorted(want)
    assert splits > 5


def test_price_tier_bounds(spark):
    prices = [D("999.99"), D("1000.00"), D("3000.00"), D("3000.01"), D("0.00"), D("-1.00"), None]
    df = spark.createDataFrame([(i, f"p{i}", p) for i, p in enumerate(prices)],
                               "product_id long, product_name string, unit_price decimal(10,2)")
    got = [r["price_tier"] for r in sales.price_tiers(df).orderBy("product_id").collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Budget", "Budget", "Premium"]


def test_mean_rounds_from_the_exact_value(spark):
    rows = [("a", D("0.00")), ("a", D("0.01")),                  # 0.005 -> 0.01
            ("b", D("0.01")), ("b", D("0.00")), ("b", D("0.00")),  # 0.00333 -> 0.00
            ("c", D("2000.01")), ("c", D("2000.00")), ("c", D("2000.00")),  # 2000.0033
            ("d", None)]
    df = spark.createDataFrame(rows, "category string, unit_price decimal(10,2)")
    got = dict(sales.category_avg_price(df).collect())
    assert got == {"a": D("0.01"), "b": D("0.00"), "c": D("2000.00"), "d": None}
    above = dict(sales.categories_above_avg(df).collect())
    assert above == {"c": D("2000.00")}


def test_empty_tables(spark):
    orders = spark.createDataFrame([], "order_id long, customer_id long, order_date date, "
                                       "status string, total_amount decimal(12,2)")
    buyers = spark.createDataFrame([], "customer_id long, first_name string, last_name string, "
                                       "email string, city string, state string, join_date date, "
                                       "is_premium boolean")
    assert tuple(sales.delivery_split(orders).first()) == (None, None)
    assert tuple(sales.null_key_audit(buyers).first()) == (None, None, None)
    assert sales.order_count(orders).first()[0] == 0
    assert sales.monthly_sales(orders).count() == 0


def test_nulls_and_shared_names_in_groupings(spark):
    buyers = spark.createDataFrame(
        [(1, "Ann", "Lee", True), (2, "Ann", "Lee", False), (3, "Bo", None, None)],
        "customer_id long, first_name string, last_name string, is_premium boolean")
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2023, 5, 1), "Delivered", D("5.00")),
         (11, 2, dt.date(2024, 5, 2), "Delivered", D("7.00")),
         (12, 3, dt.date(2024, 6, 1), "Cancelled", D("1.00"))],
        "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)")
    top = {r["customer_id"]: (r["customer"], r["total_spent"])
           for r in sales.top_customers(buyers, orders).collect()}
    assert top == {1: ("Ann Lee", D("5.00")), 2: ("Ann Lee", D("7.00"))}
    types = {(r["is_premium"], r["customer_type"]): r["orders"]
             for r in sales.revenue_by_customer_type(buyers, orders).collect()}
    assert types == {(True, "Premium"): 1, (False, "Standard"): 1, (None, "Standard"): 1}
    months = {r["month"]: r["orders"] for r in sales.monthly_sales(orders).collect()}
    assert months == {5: 2, 6: 1}
