"""Order batch jobs: validate batches alone, replay them in arrival order, then
validate the resulting store.

Every job writes its outputs (decisions, violations, updated store tables)
under a fresh folder of the session's work area and returns a DataFrame
read back from what it wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import batches as b
from kirana.operators import quality
from kirana.operators.changes import append_rows
from kirana.session import output_dir, work_dir
from kirana.sources import tables as t

log = logging.getLogger(__name__)


def _incoming(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Batch orders and items, materialised once under ``out``."""
    orders = b.batch_orders(t.order_batches(spark, data_dir))
    orders.write.mode("overwrite").parquet(f"{out}/incoming/orders")
    orders = spark.read.parquet(f"{out}/incoming/orders")
    items = b.batch_items(orders)
    items.write.mode("overwrite").parquet(f"{out}/incoming/items")
    return orders, spark.read.parquet(f"{out}/incoming/items")


def _append_to_store(spark: SparkSession, out: str, base: dict[str, DataFrame], decisions: DataFrame,
                     orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Write what accepted batches add to the store, and return the store.

    Only new orders and lines and the stock of products that they take from
    are written, so the cost follows the batches and not the store. New rows
    carry their batch's place in the arrival order: the store as it stood
    after any batch is the base tables and the new rows up to it.
    """
    new_orders, new_items = b.accepted_rows(decisions, orders, items)
    new_orders.write.mode("overwrite").parquet(f"{out}/added/order_headers")
    new_items.write.mode("overwrite").parquet(f"{out}/added/order_lines")
    added = {name: spark.read.parquet(f"{out}/added/{name}") for name in ("order_headers", "order_lines")}
    taken = added["order_lines"].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    (base["products"].join(taken, "product_id")
     .select("product_id", (F.col("stock_qty") - F.col("units")).cast("int").alias("stock_qty"))
     .write.mode("overwrite").parquet(f"{out}/stock"))
    stock = spark.read.parquet(f"{out}/stock").withColumnRenamed("stock_qty", "_left")
    products = (base["products"].join(stock, "product_id", "left")
                .withColumn("stock_qty", F.coalesce("_left", "stock_qty")).select(*base["products"].columns))
    return {"products": products, **{
        name: append_rows(base[name], rows.select(*base[name].columns)) for name, rows in added.items()}}


def apply_batches_alone(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Validate each batch alone, append accepted ones, lower stock, record violations."""
    orders, items = _incoming(spark, data_dir, out)
    buyers, products = t.buyers(spark, data_dir), t.products(spark, data_dir)
    headers, lines = t.order_headers(spark, data_dir), t.order_lines(spark, data_dir)
    decisions, violations = b.decide_alone(orders, items, buyers, products, headers, lines)
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    violations.write.mode("overwrite").parquet(f"{out}/violations")
    base = {"order_headers": headers, "order_lines": lines, "products": products}
    _append_to_store(spark, out, base, decisions, orders, items)
    return decisions


def replay_batches(spark: SparkSession, data_dir: str, out: str):
    """Decide all batches in arrival order and write the resulting store.

    Writes under ``out``: the incoming orders and items, the violations of
    order-independent rules, the decision rounds (a rerun into the same
    folder keeps decisions up to the first batch that differs), the
    decisions with each batch's place in the arrival order, and the orders,
    lines and stock that accepted batches change. The store after any single
    batch is ``operators.batches.store_after`` over these. Returns
    (decisions, items, store tables).
    """
    orders, items = _incoming(spark, data_dir, out)
    buyers, products = t.buyers(spark, data_dir), t.products(spark, data_dir)
    headers, lines = t.order_headers(spark, data_dir), t.order_lines(spark, data_dir)
    violations = b.static_violations(orders, items, buyers, products, headers, lines,
                                     check_stock=False)
    violations.write.mode("overwrite").parquet(f"{out}/violations")
    violations = spark.read.parquet(f"{out}/violations")
    replay = b.decide_in_order(orders, items, violations.select("batch_id"),
                               products.select("product_id", "stock_qty"), out)
    log.info("batch replay decided in %d rounds", replay.rounds)
    summary = b.batch_summary(orders, items)
    decisions = replay.decisions.join(summary, "batch_id")
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    base = {"order_headers": headers, "order_lines": lines, "products": products}
    return decisions, items, _append_to_store(spark, out, base, decisions, orders, items)


def order_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_batches_alone(spark, data_dir, work_dir(spark, "batch-apply"))


def _store_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the store tables as they are now, from their files' sizes
    and times. Decisions made against them hold until the tables change."""
    paths = [t.table_path(data_dir, name) for name in ("buyers", "products", "order_headers", "order_lines")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def order_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all batches in arrival order; a rerun on the same store goes on
    from the first batch that is new, changed or gone."""
    out = output_dir(spark, "order-replay", f"{data_dir} {_store_version(spark, data_dir)}")
    decisions, items, _ = replay_batches(spark, data_dir, out)
    return b.stock_changes(decisions, items, t.products(spark, data_dir))


def batch_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batches, then run the store's sanity checks on the result."""
    _, _, store = replay_batches(spark, data_dir, work_dir(spark, "batch-validate"))
    return quality.sanity_checks(t.buyers(spark, data_dir), store["products"],
                                 store["order_headers"], store["order_lines"])


def batch_decisions(decisions: DataFrame) -> DataFrame:
    """(batch_id, accepted, orders, items, units) of a decisions table."""
    return decisions.select("batch_id", "accepted", "orders", "items",
                            F.col("units").cast("bigint"))
