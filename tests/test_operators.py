"""Small operators on rows the tests build, odd rows included."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from kirana.functions.text import clean_price, coerce_number
from kirana.operators import changes, cleaning, profiling


def test_normalize_column_names_trims_lowers_and_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Product_ID ` int, `Final Price` int")
    assert cleaning.normalize_column_names(df).columns == ["product_id", "final price"]
    clash = spark.createDataFrame([(1, 2)], "`A` int, ` a` int")
    with pytest.raises(ValueError):
        cleaning.normalize_column_names(clash)


def test_missing_report_and_schema_listings(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, None), (None, 1.0, "y")],
                               "a int, b double, c string")
    rows = [tuple(r) for r in profiling.missing_report(df).collect()]
    assert rows == [("b", 2, 66.67), ("a", 1, 33.33), ("c", 1, 33.33)]
    assert [tuple(r) for r in profiling.list_columns(df).collect()] == [(1, "a"), (2, "b"), (3, "c")]
    assert dict(profiling.column_types(df).collect()) == {"a": "int", "b": "double", "c": "string"}


def test_renumber_rows_is_consecutive_from_zero(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 + 3).alias("row_no"))
    got = cleaning.renumber_rows(df.repartition(5), "row_no")
    pairs = sorted((r["row_no"], r["position"]) for r in got.collect())
    assert [p for _, p in pairs] == list(range(3000))


def test_keep_first_by_key_and_duplicates(spark):
    df = spark.createDataFrame(
        [(3, 1, "b"), (1, 1, "a"), (2, 1, "a"), (4, None, "c"), (5, None, "d")],
        "row_no long, product_id long, title string")
    first = sorted(tuple(r) for r in cleaning.keep_first_by_key(df).collect())
    assert first == [(1, 1, "a"), (4, None, "c")]
    dedup = sorted(r["row_no"] for r in cleaning.drop_duplicate_rows(df).collect())
    assert dedup == [1, 3, 4, 5]
    # idempotent
    again = cleaning.drop_duplicate_rows(cleaning.drop_duplicate_rows(df))
    assert again.count() == 4


def test_numbers_in_text(spark):
    # made-up price strings, including junk a scraper produces
    values = ["₹1,299", "$ 12.00", "Rs. 499", "1.299,00", '"₹99"', "on request", "1e3",
              "", "999d", "₹ 450.50", None, " 42 ", "NaN"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(clean_price("s"), coerce_number("s")).collect()]
    assert got == [(1299.0, 0.0), (12.0, 0.0), (None, 0.0), (1.299, 0.0), (99.0, 0.0),
                   (None, 0.0), (1000.0, 1000.0), (None, 0.0), (None, 0.0), (450.5, 0.0),
                   (None, 0.0), (42.0, 42.0), (None, 0.0)]


def test_defaults_fill_only_omitted_columns(spark):
    table = spark.createDataFrame([(1, 10, D("1.00"), "Shipped", dt.date(2024, 1, 1))],
                                  "order_id long, customer_id long, total_amount decimal(12,2), "
                                  "status string, order_date date")
    new = spark.createDataFrame([(2, 10, D("2.00"), dt.date(2024, 1, 2))],
                                "order_id long, customer_id long, total_amount decimal(12,2), "
                                "order_date date")
    explicit_null = spark.createDataFrame([(3, None)], "order_id long, status string")
    out = changes.append_rows(table, new, changes.STORE_DEFAULTS["order_headers"])
    assert sorted((r["order_id"], r["status"]) for r in out.collect()) == [(1, "Shipped"), (2, "Pending")]
    shaped = changes.apply_defaults(explicit_null, table, changes.STORE_DEFAULTS["order_headers"])
    assert shaped.first()["status"] is None


def test_decrement_stock_sums_repeated_products(spark):
    products = spark.createDataFrame([(1, 10), (2, 5), (3, None)], "product_id long, stock_qty int")
    deltas = spark.createDataFrame([(1, 2), (1, 3), (2, 1)], "product_id long, quantity int")
    got = dict(changes.decrement_stock(products, deltas).collect())
    assert got == {1: 5, 2: 4, 3: None}


def test_stack_by_name_keeps_values_in_their_columns(spark):
    a = spark.createDataFrame([("1", "x")], "product_id string, title string")
    b = spark.createDataFrame([("y", "2", "red")], "title string, product_id string, colour string")
    got = sorted(tuple(r) for r in changes.stack_by_name([a, b]).collect())
    assert got == [("1", "x", None), ("2", "y", "red")]


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from kirana.__main__ import jobs, main
    names = jobs()
    assert {"product_net_revenue", "order_store_audit", "listing_profile_report",
            "order_batch_replay", "normalize_names"} <= set(names)
    assert main(["--list"]) == 0
    assert "top_customers" in capsys.readouterr().out
    assert main(["delivery_split", small_dir, "--show", "1"]) == 0
    assert "delivered_count" in capsys.readouterr().out
