"""Jobs that bring the order store up to date: a text feed of orders, and
buyers with several accounts. Each writes its tables into a folder named
after its input, so that a rerun replaces them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import accounts, feeds
from kirana.plans.store_jobs import load_store, store_tables
from kirana.session import output_dir
from kirana.sources import tables as t

log = logging.getLogger(__name__)


def load_feed(feed: DataFrame, out: str) -> DataFrame:
    """Type the feed once; write accepted rows as typed orders and rejected
    rows with their original texts. Returns all typed rows."""
    typed = feeds.typed_orders(feed)
    # accepted and rejected rows are folders of one table, written in one go
    (typed.withColumn("given", F.when(~F.col("accepted"), F.col("given")))
     .withColumn("kept", F.when(F.col("accepted"), "accepted").otherwise("rejected"))
     .write.mode("overwrite").partitionBy("kept").parquet(out))
    return feed.sparkSession.read.schema(typed.schema).parquet(out).drop("given", "kept")


def order_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed as typed rows, each with its faults."""
    return load_feed(t.read_table(spark, data_dir, "order_feed"), output_dir(spark, "order-feed", data_dir))


def order_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table brought up to date from the feed's accepted rows."""
    orders = t.order_headers(spark, data_dir)
    typed = feeds.typed_orders(t.read_table(spark, data_dir, "order_feed"))
    out = output_dir(spark, "order-feed-merge", data_dir)
    feeds.latest_states(typed.where("accepted")).write.mode("overwrite").parquet(f"{out}/latest")
    latest = spark.read.parquet(f"{out}/latest")
    feeds.merged_orders(orders, latest).write.mode("overwrite").parquet(f"{out}/order_headers")
    replaced = latest.join(orders, "order_id", "left_semi").count()
    log.info("order feed: %d orders added, %d replaced", latest.count() - replaced, replaced)
    return spark.read.parquet(f"{out}/order_headers")


def merge_duplicate_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One buyer per person, with the orders of all their accounts."""
    out = output_dir(spark, "merged-buyers", data_dir)
    accounts.account_owners(t.buyers(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/accounts")
    owners = spark.read.parquet(f"{out}/accounts")
    accounts.moved_orders(t.order_headers(spark, data_dir), owners).write.mode("overwrite").parquet(
        f"{out}/order_headers")
    return accounts.merged_buyers(owners, spark.read.parquet(f"{out}/order_headers"))


def link_buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each account, also through chains of other accounts."""
    return accounts.linked_accounts(t.buyers(spark, data_dir))


def order_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the feed gave an order, written as a table."""
    typed = feeds.typed_orders(t.read_table(spark, data_dir, "order_feed"))
    out = output_dir(spark, "order-feed-history", data_dir)
    feeds.order_states(typed.where("accepted"), t.read_table(spark, data_dir, "feed_deliveries")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived on each day of the feed, and what was wrong with it."""
    typed = feeds.typed_orders(t.read_table(spark, data_dir, "order_feed"))
    return feeds.feed_quality(typed, t.read_table(spark, data_dir, "feed_deliveries"))


def order_raw_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw order data to one clean store, in three steps: orders are
    brought up to date from the feed, accounts of one person become one buyer
    who gets all their orders, and the store's rules are applied.

    Writes ``accounts`` (which buyer each account went to), the tables as they
    went into the last step, and ``store`` with kept and rejected rows (see
    ``store_jobs.load_store``). A rerun replaces all of them. Returns the
    number of rows in, kept and rejected per table.
    """
    out = output_dir(spark, "raw-to-store", data_dir)
    raw = store_tables(spark, data_dir)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    typed = feeds.typed_orders(t.read_table(spark, data_dir, "order_feed"))
    latest = written(feeds.latest_states(typed.where("accepted")), "latest")
    owners = written(accounts.account_owners(raw["buyers"]).select("customer_id", "owner_id"), "accounts")
    orders = accounts.moved_orders(feeds.merged_orders(raw["order_headers"], latest), owners)
    merged = {"buyers": written(accounts.one_row_per_person(raw["buyers"]), "buyers"),
              "order_headers": written(orders, "order_headers")}
    return load_store(raw | merged, f"{out}/store")
