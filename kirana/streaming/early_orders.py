"""Hold orders that arrive before their buyer is registered.

Orders and buyers are two streams of files. An order whose buyer is known is
accepted. Any other waits: it is released when the buyer arrives, and
rejected once buyers who joined after the end of its wait have arrived. So
the buyers' dates are the clock: nothing is rejected while buyers are late as
a whole, and an order counts however late it arrives itself.

Each micro-batch writes its decisions, the orders that still wait and the
clock. If it is repeated after a failure, it replaces its own files, so no
order is lost or decided twice, and a restarted stream goes on with the orders
that were waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.sources.tables import ORDER_COLUMNS, STORE_SCHEMAS

WAIT_DAYS = 30
ORDERS = "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)"
DECIDED = f"{ORDERS}, outcome string, decided_on date"


def decide(orders: DataFrame, buyers: DataFrame, clock: object, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Each order with its outcome and the day of that decision: accepted,
    released, rejected, or waiting. ``buyers`` (customer_id, join_date) are
    those known so far, ``clock`` is the latest join_date of all, or None."""
    joined = orders.join(buyers.withColumnRenamed("customer_id", "buyer"), F.col("customer_id") == F.col("buyer"), "left")
    last_day = F.date_add("order_date", wait_days)
    over = F.coalesce(last_day < F.lit(clock).cast("date"), F.lit(False)) | F.col("order_date").isNull() | F.col("customer_id").isNull()
    outcome = (F.when(F.col("join_date") <= F.col("order_date"), "accepted")
               .when(F.col("join_date") <= last_day, "released")
               .when(F.col("join_date").isNotNull() | over, "rejected").otherwise("waiting"))
    day = F.when(F.col("outcome") == "accepted", F.col("order_date")).when(F.col("outcome") == "released", F.col("join_date"))
    return joined.withColumn("outcome", outcome).select(
        *ORDER_COLUMNS, "outcome", F.coalesce(day, last_day).alias("decided_on"))


def take_in(rows: DataFrame, epoch: int, table: str, wait_days: int = WAIT_DAYS) -> None:
    """Decide what a micro-batch of new orders and buyers allows to decide."""
    spark = rows.sparkSession
    new = rows.where("buyer is not null").select("buyer.customer_id", "buyer.join_date").where("join_date is not null")
    # a row without an id only moves the clock
    new.write.mode("overwrite").parquet(f"{table}/buyers/epoch={epoch}")
    buyers = spark.read.schema("customer_id long, join_date date, epoch long").parquet(f"{table}/buyers").where(F.col("epoch") <= epoch)
    clock = buyers.agg(F.max("join_date")).first()[0]
    orders = rows.where("order is not null").select("order.*")
    if epoch:
        orders = orders.unionByName(spark.read.schema(ORDERS).parquet(f"{table}/waiting/epoch={epoch - 1}"))
    ids = orders.select("customer_id").distinct()
    known = buyers.where("customer_id is not null").select("customer_id", "join_date").join(ids, "customer_id", "left_semi")
    decide(orders, known, clock, wait_days).write.mode("overwrite").parquet(f"{table}/seen/epoch={epoch}")
    seen = spark.read.schema(DECIDED).parquet(f"{table}/seen/epoch={epoch}")
    for folder, which in (("kept", "outcome in ('accepted', 'released')"), ("rejected", "outcome = 'rejected'")):
        seen.where(which).write.mode("overwrite").parquet(f"{table}/{folder}/epoch={epoch}")
    seen.where("outcome = 'waiting'").select(*ORDER_COLUMNS).write.mode("overwrite").parquet(f"{table}/waiting/epoch={epoch}")


def start_early_orders(spark: SparkSession, orders_dir: str, buyers_dir: str, table: str, checkpoint: str,
                       wait_days: int = WAIT_DAYS, available_now: bool = True) -> StreamingQuery:
    """Stream the Parquet files of both folders into ``table``. With
    ``available_now`` the query processes what is there and stops."""
    orders, buyers = (spark.readStream.schema(STORE_SCHEMAS[name]).parquet(folder).select(F.struct("*").alias(kind))
                      for name, folder, kind in (("order_headers", orders_dir, "order"), ("buyers", buyers_dir, "buyer")))
    writer = (orders.unionByName(buyers, allowMissingColumns=True).writeStream
              .foreachBatch(lambda rows, epoch: take_in(rows, epoch, table, wait_days))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_decided(spark: SparkSession, table: str) -> DataFrame:
    """All orders decided so far. Rejected ones are in a folder of their own."""
    kept, rejected = (spark.read.schema(DECIDED).parquet(f"{table}/{folder}") for folder in ("kept", "rejected"))
    return kept.unionByName(rejected).drop("epoch")
