"""Apply incoming order batches from a stream, once each, in arrival order.

Rows of ``order_batches`` arrive as files in a watched folder. Each
micro-batch (``foreachBatch``):

1. adds its rows to the rows still pending, dropping batch ids that were
   already decided (a repeat delivery) and repeated rows;
2. advances the arrival watermark (latest ``received_at`` seen) and
   releases the batches whose first arrival is at least ``complete_after``
   older than it -- by then all of their rows are present;
3. decides the released batches with the replay rules
   (``operators.batches.decide_in_order``) against the store as left by
   earlier micro-batches: base tables plus the orders and lines accepted
   so far, and stock lowered by the units taken so far;
4. writes, for its step: decisions, accepted orders and lines, units taken
   per product, running totals of decided batch ids and units taken (so a
   step reads one folder of each, not every earlier step's), the rows
   still pending and the watermark, and finally a commit marker.

State lives in Parquet folders under ``state_dir``, keyed by a step number
that follows the commits (the stream's epoch id is recorded with it). Only
committed steps are read; a micro-batch replayed after a restart either
finds its epoch committed and is skipped, or reruns the same step number
and overwrites its own folders, so nothing is applied twice. ``flush``
decides what is still pending once the input is known to be complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kirana.operators import batches as b
from kirana.sources.tables import no_rows, one_row, read_if_there

LINE_TYPE = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_pct", T.DecimalType(5, 2)),
]))
BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("lines", LINE_TYPE),
])

DECISION_SCHEMA = ("batch_id long, batch_start timestamp, accepted boolean, "
                   "orders long, items long, units long")
ORDER_SCHEMA = ("order_id long, customer_id long, order_date date, status string, "
                "total_amount decimal(12,2)")
ITEM_SCHEMA = ("item_id long, order_id long, product_id long, quantity int, "
               "unit_price decimal(10,2), discount_pct decimal(5,2)")
TAKEN_SCHEMA = "product_id long, units long"


class BatchStreamState:
    """Epoch-keyed state of the batch stream, stored under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, buyers: DataFrame,
                 products: DataFrame, orders: DataFrame, lines: DataFrame,
                 complete_after: dt.timedelta = dt.timedelta(days=7)):
        self.spark, self.dir = spark, state_dir.rstrip("/")
        self.buyers, self.products = buyers, products
        self.orders, self.lines = orders, lines
        self.complete_after = complete_after

    # -- reading committed state ---------------------------------------
    def _commits(self) -> list[tuple[int, int | None]]:
        marks = read_if_there(self.spark, f"{self.dir}/_commits")
        if marks is None:
            return []
        return sorted((int(r["step"]), r["stream_epoch"])
                      for r in marks.select("step", "stream_epoch").collect())

    def committed(self) -> list[int]:
        return [step for step, _ in self._commits()]

    def _read(self, name: str, epochs: list[int], schema: str) -> DataFrame:
        paths = [f"{self.dir}/{name}/epoch={e}" for e in epochs]
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def decisions(self, epochs: list[int] | None = None) -> DataFrame:
        epochs = self.committed() if epochs is None else epochs
        return self._read("decisions", epochs, DECISION_SCHEMA)

    def _added(self, epochs):
        orders = self._read("orders", epochs, ORDER_SCHEMA)
        items = self._read("items", epochs, ITEM_SCHEMA)
        taken = self._read("taken_total", epochs[-1:], TAKEN_SCHEMA)
        return orders, items, taken

    def _undecided(self, rows: DataFrame, epochs: list[int]) -> DataFrame:
        """The rows of batches that no committed step has decided. Each step
        adds its decisions to a folder of its own; of these, only files whose
        range of batch ids meets the incoming one are read."""
        low, high = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
        if not epochs or low is None:
            return rows
        decided = (self.spark.read.schema(DECISION_SCHEMA + ", epoch int").parquet(f"{self.dir}/decisions")
                   .where((F.col("epoch") <= epochs[-1]) & F.col("batch_id").between(low, high)))
        return rows.join(decided.select("batch_id"), "batch_id", "left_anti")

    def _pending_and_watermark(self, epochs):
        if not epochs:
            return no_rows(self.spark, BATCH_SCHEMA), None
        last = epochs[-1]
        pending = self.spark.read.schema(BATCH_SCHEMA).parquet(f"{self.dir}/pending/epoch={last}")
        mark = self.spark.read.parquet(f"{self.dir}/watermark/epoch={last}").first()
        return pending, (mark["watermark"] if mark else None)

    # -- one step --------------------------------------------------------
    def step(self, new_rows: DataFrame, stream_epoch: int | None, final: bool = False) -> None:
        commits = self._commits()
        if stream_epoch is not None and any(e == stream_epoch for _, e in commits):
            return
        done = [step for step, _ in commits]
        epoch = (done[-1] + 1) if done else 0
        pending, watermark = self._pending_and_watermark(done)
        rows = (self._undecided(pending.unionByName(new_rows.select(*BATCH_SCHEMA.fieldNames())), done)
                .dropDuplicates(["batch_id", "order_id", "received_at"]))
        rows.write.mode("overwrite").parquet(f"{self.dir}/work/rows/epoch={epoch}")
        rows = self.spark.read.parquet(f"{self.dir}/work/rows/epoch={epoch}")
        latest = rows.agg(F.max("received_at").alias("m")).first()["m"]
        if watermark is None or (latest is not None and latest > watermark):
            watermark = latest
        starts = rows.groupBy("batch_id").agg(F.min("received_at").alias("_start"))
        if final or watermark is None:
            ready = starts
        else:
            ready = starts.where(F.col("_start") <= F.lit(watermark - self.complete_after))
        ready_rows = rows.join(ready.select("batch_id"), "batch_id", "left_semi")
        waiting = rows.join(ready.select("batch_id"), "batch_id", "left_anti")
        if ready.isEmpty():
            self._nothing_decided(epoch)
        else:
            self._decide(ready_rows, done, epoch, "flush" if final else f"epoch-{stream_epoch}")
        self._carry_totals(done, epoch)
        waiting.write.mode("overwrite").parquet(f"{self.dir}/pending/epoch={epoch}")
        one_row(self.spark, watermark=F.lit(watermark).cast("timestamp")).write.mode(
            "overwrite").parquet(f"{self.dir}/watermark/epoch={epoch}")
        one_row(self.spark, stream_epoch=F.lit(stream_epoch).cast("long")).write.mode(
            "overwrite").parquet(f"{self.dir}/_commits/step={epoch}")

    def _carry_totals(self, done: list[int], epoch: int) -> None:
        """Write the units taken so far, a row per product at most, so the
        next step reads one folder instead of every earlier step's."""
        taken = (self._read("taken_total", done[-1:], TAKEN_SCHEMA)
                 .unionByName(self._read("taken", [epoch], TAKEN_SCHEMA))
                 .groupBy("product_id").agg(F.sum("units").cast("bigint").alias("units")))
        taken.write.mode("overwrite").parquet(f"{self.dir}/taken_total/epoch={epoch}")

    def _nothing_decided(self, epoch: int) -> None:
        """Write the empty outputs of a step that released no batch."""
        for name, schema in (("decisions", DECISION_SCHEMA), ("orders", ORDER_SCHEMA),
                             ("items", ITEM_SCHEMA), ("taken", TAKEN_SCHEMA)):
            no_rows(self.spark, schema).write.mode("overwrite").parquet(
                f"{self.dir}/{name}/epoch={epoch}")

    def _decide(self, ready_rows: DataFrame, done: list[int], epoch: int, cause: str) -> None:
        added_orders, added_items, taken = self._added(done)
        # the released orders and items feed every rule below: write them once
        incoming = f"{self.dir}/work/incoming/epoch={epoch}"
        b.batch_orders(ready_rows).write.mode("overwrite").parquet(f"{incoming}/orders")
        orders = self.spark.read.parquet(f"{incoming}/orders")
        b.batch_items(orders).write.mode("overwrite").parquet(f"{incoming}/items")
        items = self.spark.read.parquet(f"{incoming}/items")
        store_orders = self.orders.select("order_id").unionByName(added_orders.select("order_id"))
        store_lines = self.lines.select("item_id").unionByName(added_items.select("item_id"))
        violations = b.static_violations(orders, items, self.buyers, self.products,
                                         store_orders, store_lines, check_stock=False)
        used = taken.groupBy("product_id").agg(F.sum("units").alias("_used"))
        stock = (self.products.select("product_id", "stock_qty").join(used, "product_id", "left")
                 .select("product_id",
                         (F.col("stock_qty") - F.coalesce("_used", F.lit(0))).alias("stock_qty")))
        replay = b.decide_in_order(orders, items, violations.select("batch_id"), stock,
                                   f"{self.dir}/work/decide/step={epoch}/{cause}")
        decisions = replay.decisions.join(b.batch_summary(orders, items), "batch_id")
        decisions.write.mode("overwrite").parquet(f"{self.dir}/decisions/epoch={epoch}")
        decisions = self.spark.read.parquet(f"{self.dir}/decisions/epoch={epoch}")
        ok = decisions.where(F.col("accepted")).select("batch_id")
        new_orders = (orders.join(ok, "batch_id", "left_semi")
                      .select("order_id", "customer_id", "order_date", "status", "total_amount"))
        new_items = (items.join(ok, "batch_id", "left_semi")
                     .select("item_id", "order_id", "product_id", "quantity", "unit_price",
                             "discount_pct"))
        new_orders.write.mode("overwrite").parquet(f"{self.dir}/orders/epoch={epoch}")
        new_items.write.mode("overwrite").parquet(f"{self.dir}/items/epoch={epoch}")
        (new_items.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
         .write.mode("overwrite").parquet(f"{self.dir}/taken/epoch={epoch}"))

    def flush(self) -> None:
        """Decide every pending batch (the input is complete)."""
        self.step(no_rows(self.spark, BATCH_SCHEMA), None, final=True)


def start_batch_stream(state: BatchStreamState, source_dir: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the Parquet files of ``source_dir`` into ``state``."""
    reader = state.spark.readStream.schema(BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, epoch: state.step(df, epoch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
