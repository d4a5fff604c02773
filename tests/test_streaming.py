"""Streams of orders and buyers, fed in pieces with a restart between them."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from kirana.sources.tables import STORE_SCHEMAS
from kirana.streaming import daily_sales, early_orders
from kirana.streaming.order_batches import BATCH_SCHEMA

DAY = dt.date(2024, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def land(spark, folder, schema, rows):
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    spark.createDataFrame(rows, nullable).coalesce(1).write.mode("append").parquet(folder)


def test_orders_wait_for_their_buyers(spark, tmp_path):
    """Made-up buyers and orders; each step is a new run of the stream."""
    def step(buyers, orders):
        land(spark, f"{tmp_path}/buyers", STORE_SCHEMAS["buyers"], [(i, *[None] * 5, joined, None) for i, joined in buyers])
        land(spark, f"{tmp_path}/orders", STORE_SCHEMAS["order_headers"],
             [(i, buyer, ordered, "Pending", Decimal("1.50")) for i, buyer, ordered in orders])
        early_orders.start_early_orders(spark, f"{tmp_path}/orders", f"{tmp_path}/buyers", f"{tmp_path}/table",
                                        f"{tmp_path}/checkpoint").awaitTermination()
        rows = early_orders.read_decided(spark, f"{tmp_path}/table").collect()
        return sorted((r.order_id, r.outcome[:3], r.decided_on and (r.decided_on - DAY).days) for r in rows)

    now = step([(1, day(0)), (5, None)], [(10, 1, day(0)), (11, 2, day(0)), (12, 3, day(0)), (13, None, day(0)), (14, 1, None), (15, 5, day(0))])
    assert now == [(10, "acc", 0), (13, "rej", 30), (14, "rej", None)]
    # buyer 2 comes on the last day, another copy of order 12 too
    now = step([(2, day(30))], [(12, 3, day(0)), (16, 2, day(29)), (17, 4, day(20))])
    assert now == [(10, "acc", 0), (11, "rel", 30), (13, "rej", 30), (14, "rej", None), (16, "rel", 30)]
    now = step([(3, day(31))], [])
    assert now[2:5] == [(12, "rej", 30), (12, "rej", 30), (13, "rej", 30)] and (15, "rej", 30) in now and len(now) == 8
    # an order may be late itself; a row without an id moves the clock
    now = step([(None, day(51))], [(18, 2, day(30)), (19, 1, day(-5))])
    assert now[-3:] == [(17, "rej", 50), (18, "acc", 30), (19, "rel", 0)] and len(now) == 11


def test_daily_sales_are_corrected(spark, tmp_path):
    def step(*rows):
        land(spark, f"{tmp_path}/in", BATCH_SCHEMA, [
            (1, dt.datetime(2024, 3, 1, 12) + dt.timedelta(days=received), order, 1, ordered, None, Decimal(total), [])
            for received, order, ordered, total in rows])
        daily_sales.start_daily_sales(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
        rows = daily_sales.read_daily_sales(spark, f"{tmp_path}/table").collect()
        return sorted(((r.day - DAY).days, r.orders, int(r.revenue), r.late_orders) for r in rows)

    assert daily_sales.read_daily_sales(spark, f"{tmp_path}/table").collect() == []
    assert step((0, 1, None, 10), (0, 2, day(0), 5), (1, 1, None, 10)) == [(0, 2, 15, 0)]
    # order 1 is delivered again, order 3 belongs to a day already written
    assert step((2, 1, None, 99), (2, 3, day(0), 7), (2, 4, day(2), 1)) == [(0, 3, 22, 1), (2, 1, 1, 0)]
    assert step((3, 5, day(2), 1)) == [(0, 3, 22, 1), (2, 2, 2, 1)]


def test_a_repeated_micro_batch_replaces_its_result(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), 7, 1, None, None, Decimal(3), [])], BATCH_SCHEMA)
    for epoch in (0, 0, 1, 1):
        daily_sales.count_orders(rows, epoch, str(tmp_path))
        assert [(r.orders, int(r.revenue)) for r in daily_sales.read_daily_sales(spark, str(tmp_path)).collect()] == [(1, 3)]
