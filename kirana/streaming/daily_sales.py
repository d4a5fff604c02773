"""Keep orders and revenue per day up to date while orders arrive.

An order counts once, for its own day, however late it arrives; that day's
row is then written anew. Each micro-batch writes what it has counted, and a
new version of the daily table next to the last one. If it is repeated after
a failure, it replaces its own files, so no order is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.sources.tables import read_if_there
from kirana.streaming.order_batches import BATCH_SCHEMA

COUNTED = "order_id long, day date, late boolean, total_amount decimal(12,2)"
DAYS = "day date, orders long, revenue decimal(38,2), late_orders long, epoch long"


def _utc_date(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Each order as it was first received, with the day that it belongs to
    and whether it came after that day."""
    first = rows.groupBy("order_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct("order_date", "total_amount"), "received_at").alias("first"))
    received = _utc_date(F.col("received_at"))
    return (first.withColumn("day", F.coalesce("first.order_date", received))
            .select("order_id", "day", (received > F.col("day")).alias("late"), "first.total_amount"))


def sales_per_day(orders: DataFrame) -> DataFrame:
    return orders.groupBy("day").agg(
        F.count("*").alias("orders"), F.sum(F.col("total_amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue"),
        F.count_if("late").alias("late_orders"))


def count_orders(rows: DataFrame, epoch: int, table: str) -> None:
    """Add one micro-batch to the table."""
    spark = rows.sparkSession
    new = first_deliveries(rows)
    low, high = rows.agg(F.min("order_id"), F.max("order_id")).first()
    if epoch and low is not None:
        # only files whose range of ids meets the incoming one are read
        counted = spark.read.schema(f"{COUNTED}, epoch long").parquet(f"{table}/orders").where(
            (F.col("epoch") < epoch) & F.col("order_id").between(low, high))
        new = new.join(counted.select("order_id"), "order_id", "left_anti")
    new.write.mode("overwrite").parquet(f"{table}/orders/epoch={epoch}")
    days = sales_per_day(spark.read.schema(COUNTED).parquet(f"{table}/orders/epoch={epoch}"))
    if epoch:
        days = days.unionByName(spark.read.schema(DAYS).parquet(f"{table}/days{(epoch - 1) % 2}").drop("epoch"))
    totals = days.groupBy("day").agg(*[F.sum(c).cast(days.schema[c].dataType).alias(c) for c in days.columns[1:]])
    # versions take turns in two folders: the last one stays until this one is complete
    totals.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{table}/days{epoch % 2}")


def start_daily_sales(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Stream the order batches that arrive as Parquet files in ``source_dir``
    into ``table``."""
    writer = (spark.readStream.schema(BATCH_SCHEMA).parquet(source_dir).writeStream
              .foreachBatch(lambda rows, epoch: count_orders(rows, epoch, table))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    """The latest version: one row for each day with orders."""
    versions = [df for k in (0, 1) if (df := read_if_there(spark, f"{table}/days{k}")) is not None]
    if not versions:
        return spark.createDataFrame([], DAYS).drop("epoch")
    latest = max(versions, key=lambda df: -1 if (row := df.select("epoch").first()) is None else row["epoch"])
    return latest.drop("epoch")
