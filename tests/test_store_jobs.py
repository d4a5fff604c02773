"""Order-store integrity jobs match their reference SQL."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kirana.operators import quality
from kirana.plans import store_jobs
from kirana.plans.sql import reference_sql

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = ["order_store_audit", "order_store_validation", "order_store_load",
        "order_store_layout"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_store_job_matches_reference(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(getattr(store_jobs, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), reference_sql(name))
    assert_same_rows(got, want, f"{name} on {which}")


def test_orphan_line_missing_both_parents_counts_once(spark):
    lines = spark.createDataFrame(
        [(1, 10, 100, 1, 5.0, 0.0), (2, 99, 999, 1, 5.0, 0.0), (3, 10, 999, 1, 5.0, 0.0)],
        "item_id long, order_id long, product_id long, quantity int, unit_price double, discount_pct double")
    orders = spark.createDataFrame([(10,)], "order_id long")
    products = spark.createDataFrame([(100,)], "product_id long")
    assert quality.orphan_items(lines, orders, products).first()["value"] == 2


def test_layout_filters_return_the_same_rows(spark, small_dir):
    written = store_jobs.order_store_layout(spark, small_dir)
    given = spark.read.parquet(f"{small_dir}/order_headers.parquet")
    for cond in [F.col("status") == "Delivered", F.col("status").isNull(),
                 F.col("order_date").between("2023-03-01", "2023-03-31")]:
        assert written.where(cond).count() == given.where(cond).count()


def test_rerunning_the_load_replaces_it(spark, small_dir):
    from kirana.session import output_dir
    first = {r["table_name"]: r["rows_kept"] for r in
             store_jobs.order_store_load(spark, small_dir).collect()}
    second = {r["table_name"]: r["rows_kept"] for r in
              store_jobs.order_store_load(spark, small_dir).collect()}
    assert first == second
    out = output_dir(spark, "order-store", small_dir)
    for name, kept in second.items():
        table = store_jobs.loaded_rows(spark, out, name)
        assert table.count() == kept
        assert "_rules" not in table.columns
        rejected = store_jobs.loaded_rows(spark, out, name, kept=False)
        assert rejected.where("size(_rules) = 0").count() == 0


def made_up_store():
    """Rows made up so that each breaks the rules it is named after."""
    buyer = ("City", "State", "2024-01-01", "true")
    return {
        "buyers": [("1", "Ann", "Lee", "a@x", *buyer), ("1x", "type", "Lee", "b@x", *buyer), ("2", None, "Lee", "c@x", *buyer),
                   ("3", "n" * 51, "Lee", "d@x", *buyer), ("4", "same", "mail", "e@x", *buyer), ("5", "same", "mail", "e@x", *buyer),
                   ("6", "Bo", "Lee", "f@x", "City", "State", "2024-02-30", None), ("1", "Ann", "Lee", "a@x", *buyer)],
        "products": [("10", "Tee", "Clothing", "B", "100.00", "5"), ("11", "Cap", "Clothing", "B", "12,50", "5"),
                     ("12", "Mug", "Home", "B", "0", "5"), ("13", "Pen", "Home", "B", "1", "-1"),
                     ("14", "one", "Home", "B", "1", "1"), ("14", "two", "Home", "B", "1", "1")],
        "order_headers": [("100", "1", "2024-01-02", "Pending", "10"), ("101", "2", "2024-01-02", "Pending", "10"),
                          ("102", "1", "2 Jan", "Pending", "10"), ("103", "1", "2024-01-02", "pending", "-1"),
                          ("104", "1", "2024-01-02", "Shipped", "ten")],
        "order_lines": [("1000", "100", "10", "1", "5", None), ("1001", "101", "10", "1", "5", "0"), ("1002", "100", "11", "1", "5", "0"),
                        ("1003", "100", "10", "0", "0", "101"), ("1004", None, "10", "many", "5", "0")],
    }


def test_text_rows_are_rejected_with_their_rules(spark, tmp_path):
    from kirana.sources.tables import TABLE_COLUMNS
    raw = {name: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TABLE_COLUMNS[name]))
           for name, rows in made_up_store().items()}
    counts = {r.table_name: tuple(r)[1:] for r in store_jobs.load_store(raw, str(tmp_path / "out")).collect()}
    assert counts == {"buyers": (8, 1, 6), "products": (6, 1, 5), "order_headers": (5, 1, 4), "order_lines": (5, 1, 4)}
    broken = {}
    for name in raw:
        key = TABLE_COLUMNS[name][0]
        for r in store_jobs.loaded_rows(spark, str(tmp_path / "out"), name, kept=False).collect():
            broken.setdefault(r.given[key], set()).update(r["_rules"])
    assert broken == {
        "1x": {"type:customer_id"}, "2": {"required:first_name"}, "3": {"length:first_name"}, "4": {"unique:email"},
        "5": {"unique:email"}, "6": {"type:join_date"}, "11": {"type:unit_price"}, "12": {"check:unit_price"},
        "13": {"check:stock_qty"}, "14": {"primary_key"}, "101": {"foreign_key:customer_id"}, "102": {"type:order_date"},
        "103": {"check:status", "check:total_amount"}, "104": {"type:total_amount"}, "1001": {"foreign_key:order_id"},
        "1002": {"foreign_key:product_id"}, "1003": {"check:quantity", "check:unit_price", "check:discount_pct"},
        "1004": {"required:order_id", "type:quantity"}}


def test_layout_keeps_empty_and_missing_statuses_apart(spark, tmp_path):
    from kirana.sources.layout import read_orders_layout, write_for_filters
    rows = [(1, ""), (2, None), (3, " Shipped"), (4, "a/b=c")]
    df = spark.createDataFrame([(i, 1, None, s, None) for i, s in rows],
                               "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)")
    write_for_filters(df, str(tmp_path / "order_headers"), "status", "order_date")
    back = read_orders_layout(spark, str(tmp_path))
    assert sorted(back.select("order_id", "status").collect()) == rows
    assert [r.order_id for r in back.where("status = ''").collect()] == [1]


def test_rows_are_shuffled_once_for_key_tests(spark, tmp_path):
    rows = [(key, name, "x", "c", Decimal(1), 1) for key, name in ((1, "A"), (1, "A"), (2, "B"), (2, "C"), (None, "D"))]
    spark.createDataFrame(rows, "product_id long, product_name string, category string, brand string, "
                                "unit_price decimal(10,2), stock_qty int").write.parquet(str(tmp_path / "p"))
    checked = quality.checked_rows(spark.read.parquet(str(tmp_path / "p")), quality.PRODUCT_RULES, {})
    got = sorted((r.product_name, r._rules, r.given and r.given.product_name) for r in checked.collect())
    assert got == [("A", [], None), ("B", ["primary_key"], "B"), ("C", ["primary_key"], "C"),
                   ("D", ["required:product_id"], "D")]
    plan = checked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_references_are_checked_without_moving_whole_rows(spark, tmp_path, capsys):
    rows = [(1, 10, 20), (1, 10, 20), (2, 11, 20), (3, 10, 20), (3, 11, 21), (None, 11, 20), (None, 10, 21), (4, None, 20)]
    lines = spark.createDataFrame([(*r, 1, Decimal(5), None) for r in rows], "item_id long, order_id long, product_id long, "
                                  "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)")
    for name, df in {"lines": lines, "orders": spark.createDataFrame([(10,)], "order_id long"),
                     "products": spark.createDataFrame([(20,)], "product_id long")}.items():
        df.write.parquet(str(tmp_path / name))
    lines, orders, products = (spark.read.parquet(str(tmp_path / n)) for n in ("lines", "orders", "products"))
    checked = quality.checked_rows(lines, quality.LINE_RULES, {"order_headers": orders, "products": products})
    got = {(r.item_id, r.order_id, r.product_id): set(r._rules) for r in checked.collect()}
    order, product = "foreign_key:order_id", "foreign_key:product_id"
    assert checked.count() == 7 and got == {
        (1, 10, 20): set(), (2, 11, 20): {order}, (3, 10, 20): {"primary_key"}, (3, 11, 21): {"primary_key", order, product},
        (None, 11, 20): {"required:item_id", order}, (None, 10, 21): {"required:item_id", product}, (4, None, 20): {"required:order_id"}}
    capsys.readouterr()
    # parents too large to be sent to every task
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.checked_rows(lines, quality.LINE_RULES, {"order_headers": orders, "products": products}).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out, re.MULTILINE)
    assert len([columns for columns in moved if "quantity#" in columns]) == 1
