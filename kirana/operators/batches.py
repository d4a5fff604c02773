"""All-or-nothing order batches: validation, decisions in arrival order, apply.

An incoming batch holds one to three new orders, each with its lines. A
batch is accepted only if every order and line passes every rule; then its
orders and lines are appended and stock is lowered by the ordered units.
A rejected batch changes nothing.

Rules that depend only on the batch and the store as given (the buyer and
products exist, the ids are new, quantities, prices, discounts and totals
are valid, the product's stock is known) are plain joins and filters.

Two rules depend on earlier accepted batches when batches are applied in
arrival order: stock left after earlier batches, and ids added by earlier
batches. ``decide_in_order`` settles them without a per-batch loop: every
round brackets the stock each undecided batch could see between the
smallest consumption (only batches already accepted) and the largest
(accepted plus undecided). A batch that fits even in the worst case is
accepted; one that does not fit even in the best case is rejected. The
earliest undecided batch always sees an exact bracket, so every round
decides at least one batch, and in practice a handful of rounds decide
all of them. Each round is a running sum per product (range-partitioned,
so a best-selling product is spread over many tasks) and a window per id
(ids repeat rarely), and its decisions are written to the work folder, which both cuts
the lineage and lets a restarted run continue from the last round. Rounds only
look at what batches compete for: products whose stock doesn't cover all of
them, and ids that several of them bring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators.changes import append_rows, decrement_stock
from kirana.operators.quality import ORDER_STATUSES
from kirana.operators.running import running_totals
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import one_row, read_if_there

ACCEPT, REJECT = "accepted", "rejected"


def _utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def batch_orders(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, order_id) from its first delivery, defaults filled.

    A repeat delivery carries the same rows with a later received_at and is
    dropped here. Null status becomes Pending; a null order date becomes
    the UTC date the order was received. ``batch_start`` is the earliest
    arrival of any row of the batch and orders batches for replay.
    """
    first = (batches.groupBy("batch_id", "order_id")
             .agg(F.min_by(F.struct("customer_id", "order_date", "status",
                                    "total_amount", "lines"), "received_at").alias("_r"),
                  F.min("received_at").alias("received_at")))
    orders = first.select(
        "batch_id", "order_id", "received_at",
        F.col("_r.customer_id").alias("customer_id"),
        F.coalesce(F.col("_r.order_date"), _utc_date(F.col("received_at"))).alias("order_date"),
        F.coalesce(F.col("_r.status"), F.lit("Pending")).alias("status"),
        F.col("_r.total_amount").alias("total_amount"),
        F.col("_r.lines").alias("lines"))
    return orders.withColumn(
        "batch_start", F.min("received_at").over(Window.partitionBy("batch_id")))


def batch_items(orders: DataFrame) -> DataFrame:
    """Lines of the batch orders, one row per item, null discount as 0."""
    return (orders.select("batch_id", "order_id", F.explode("lines").alias("_l"))
            .select("batch_id", "order_id",
                    F.col("_l.item_id").alias("item_id"),
                    F.col("_l.product_id").alias("product_id"),
                    F.col("_l.quantity").alias("quantity"),
                    F.col("_l.unit_price").alias("unit_price"),
                    F.coalesce(F.col("_l.discount_pct"), F.lit(0).cast("decimal(5,2)"))
                    .alias("discount_pct")))


def _existing(store_ids: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Keys of ``wanted`` that already occur in ``store_ids``, distinct.

    The store side is filtered by a semi join against the (smaller) set of
    incoming keys, so the large table is scanned once and never shuffled
    whole unless the incoming side is large too.
    """
    keys = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    return store_ids.select(key).join(keys, key, "left_semi").distinct()


def static_violations(orders: DataFrame, items: DataFrame, buyers: DataFrame,
                      products: DataFrame, store_orders: DataFrame,
                      store_lines: DataFrame, check_stock: bool = True) -> DataFrame:
    """(batch_id, rule, key) for every rule broken against the given store.

    Orders and items are each flagged in one pass: existence tests are left
    joins against the store's keys that occur among the incoming keys
    (``_existing``: the large table is filtered by the small incoming set,
    never shuffled whole to meet it), and the failed rules of a row are
    collected into an array and exploded.

    With ``check_stock`` the stock rule uses the given stock alone (each
    batch validated on its own); without it only an unknown stock is a
    violation and the running stock is left to ``decide_in_order``.
    """
    def flag(keys: DataFrame, name: str) -> DataFrame:
        return keys.withColumn(name, F.lit(True))

    def failed(checks: list) -> Column:
        return F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]),
                        lambda r: r.isNotNull())

    o = (orders.select("batch_id", "order_id", "customer_id", "status", "total_amount")
         .join(flag(_existing(buyers, "customer_id", orders), "_buyer"),
               "customer_id", "left")
         .join(flag(_existing(store_orders, "order_id", orders), "_taken"),
               "order_id", "left"))
    order_rules = o.select("batch_id", F.col("order_id").cast("bigint").alias("key"), failed([
        ("customer_id", F.col("_buyer").isNull()),
        ("order_id_exists", F.col("_taken").isNotNull()),
        ("status", ~F.col("status").isin(ORDER_STATUSES)),
        ("total_amount", ~F.coalesce(F.col("total_amount") >= 0, F.lit(False))),
    ]).alias("_rules"))

    i = (items.select("batch_id", "item_id", "product_id", "quantity", "unit_price",
                      "discount_pct")
         .join(flag(_existing(products, "product_id", items), "_known"),
               "product_id", "left")
         .join(flag(_existing(store_lines, "item_id", items), "_taken"),
               "item_id", "left"))
    item_rules = i.select("batch_id", F.col("item_id").cast("bigint").alias("key"), failed([
        ("product_id", F.col("_known").isNull()),
        ("item_id_exists", F.col("_taken").isNotNull()),
        ("quantity", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
        ("unit_price", ~F.coalesce(F.col("unit_price") > 0, F.lit(False))),
        ("discount_pct", ~F.coalesce(F.col("discount_pct").between(0, 100), F.lit(False))),
    ]).alias("_rules"))

    repeated_items = (items.where("item_id is not null").groupBy("batch_id", F.col("item_id").alias("key"))
                      .agg(F.array(F.lit("item_id_repeated")).alias("_rules"), F.count("*").alias("_n"))
                      .where("_n > 1").select("batch_id", "key", "_rules"))

    stock = products.select("product_id", "stock_qty")
    if check_stock:
        short = (units_per_product(items).join(stock, "product_id")
                 .where(~F.coalesce(F.col("stock_qty") - F.col("units") >= 0, F.lit(False))))
    else:
        unknown = stock.where(F.col("stock_qty").isNull())
        short = items.select("batch_id", "product_id").join(unknown, "product_id", "left_semi").distinct()
    stock_rules = short.select(
        "batch_id", F.col("product_id").cast("bigint").alias("key"),
        F.array(F.lit("stock")).alias("_rules"))

    return (order_rules.unionByName(item_rules).unionByName(repeated_items).unionByName(stock_rules)
            .select("batch_id", F.explode("_rules").alias("rule"), "key"))


def units_per_product(items: DataFrame) -> DataFrame:
    """(batch_id, product_id, units): ordered quantity per batch and product."""
    return (items.groupBy("batch_id", "product_id")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def batch_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(batch_id, orders, items, units) for every batch."""
    o = orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("orders"))
    i = items.groupBy("batch_id").agg(F.count(F.lit(1)).alias("items"),
                                      F.sum("quantity").cast("bigint").alias("units"))
    return (o.join(i, "batch_id", "left")
            .select("batch_id", "orders", F.coalesce("items", F.lit(0)).alias("items"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def decide_alone(orders: DataFrame, items: DataFrame, buyers: DataFrame,
                products: DataFrame, store_orders: DataFrame,
                store_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every batch on its own against the store as given.

    Returns (decisions, violations): decisions has batch_id, accepted,
    orders, items, units; violations has batch_id, rule, key.
    """
    violations = static_violations(orders, items, buyers, products, store_orders,
                                   store_lines, check_stock=True)
    bad = violations.select("batch_id").distinct().withColumn("_bad", F.lit(True))
    decisions = (batch_summary(orders, items).join(bad, "batch_id", "left")
                 .select("batch_id", F.col("_bad").isNull().alias("accepted"),
                         "orders", "items", "units"))
    return decisions, violations


@dataclass
class Replay:
    """Outcome of deciding batches in arrival order."""
    decisions: DataFrame      # batch_id, batch_start, accepted
    rounds: int


def _batch_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(batch_id, kind, id): order and item ids each batch would add."""
    return (orders.select("batch_id", F.lit("order").alias("kind"), F.col("order_id").alias("id"))
            .unionByName(items.select("batch_id", F.lit("item").alias("kind"),
                                      F.col("item_id").alias("id"))))


def decide_in_order(orders: DataFrame, items: DataFrame, static_bad: DataFrame,
                    stock: DataFrame, work: str, resume: bool = True) -> Replay:
    """Accept or reject every batch as if applied one by one in arrival order.

    ``static_bad`` lists batch ids that break an order-independent rule.
    ``stock`` is (product_id, stock_qty) before the first batch. Batches are
    ordered by (batch_start, batch_id). ``work`` is a folder for the round
    results. With ``resume`` the decisions of a previous run stand up to the
    first batch, in arrival order, that is new, changed or gone since.
    """
    spark: SparkSession = orders.sparkSession
    ensure_checkpoint_dir(spark)
    start_round, saved = _last_round(spark, work) if resume else (0, None)
    state = _before_first_round(orders, items, static_bad)
    if saved is not None:
        state = _with_standing_decisions(state, saved)
        start_round += 1
    state = _save_round(state.select("batch_id", "batch_start", "contents", "state"), work, start_round)

    rnd = start_round
    if _any_open(state):
        live = state.where(F.col("state").isNull() | (F.col("state") == F.lit(ACCEPT))).select("batch_id", "batch_start")
        usage = _contested_usage(items, stock, live).checkpoint(eager=True)
        ids = _contested_ids(orders, items, live).checkpoint(eager=True)
    while _any_open(state):
        rnd += 1
        state = _save_round(_one_round(state, usage, ids), work, rnd)
    return Replay(state.select("batch_id", "batch_start",
                               (F.col("state") == F.lit(ACCEPT)).alias("accepted")), rnd)


def _any_open(state: DataFrame) -> bool:
    return not state.where(F.col("state").isNull()).isEmpty()


def _before_first_round(orders: DataFrame, items: DataFrame, static_bad: DataFrame) -> DataFrame:
    """One row per batch, rejected if in ``static_bad``. ``contents`` is a number
    for all rows of the batch and that verdict; others give another number."""
    def numbered(df: DataFrame, kind: str) -> Column:
        return F.xxhash64(F.lit(kind), *df.columns).alias("row")

    rows = (orders.select("batch_id", "batch_start", F.lit(True).alias("_there"), numbered(orders, "order"))
            .unionByName(items.select("batch_id", numbered(items, "item")), allowMissingColumns=True)
            .unionByName(static_bad.select("batch_id", F.lit(True).alias("_bad")), allowMissingColumns=True))
    batches = rows.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.min("batch_start").alias("batch_start"), F.max("_there").alias("_there"), F.max("_bad").alias("_bad"),
        F.sum(F.shiftright("row", 32)).alias("_high"), F.sum(F.col("row").bitwiseAND(0xFFFFFFFF)).alias("_low"))
    return batches.where("_there").select("batch_id", "batch_start", F.xxhash64("_high", "_low", "_bad").alias("contents"),
                                          F.when(F.col("_bad"), F.lit(REJECT)).alias("state"))


def _contested_usage(items: DataFrame, stock: DataFrame, live: DataFrame) -> DataFrame:
    """Units per ``live`` batch and product, for products whose stock doesn't cover
    all batches. Any other product has enough for each batch, in any order."""
    scarce = (items.groupBy("product_id").agg(F.sum(F.greatest("quantity", F.lit(0))).alias("_wanted"))
              .join(stock, "product_id").groupBy("product_id")
              .agg(F.sum("_wanted").alias("_wanted"), F.min("stock_qty").alias("_stock"))
              .where(F.col("_wanted") > F.col("_stock")))
    return (units_per_product(items.join(scarce, "product_id", "left_semi")).join(live, "batch_id")
            .join(stock.select("product_id", "stock_qty"), "product_id"))


def _contested_ids(orders: DataFrame, items: DataFrame, live: DataFrame) -> DataFrame:
    """Order and item ids of the ``live`` batches that more than one batch would add."""
    ids = _batch_ids(orders, items)
    shared = (ids.groupBy(F.col("kind").alias("_kind"), F.col("id").alias("_id"))
              .agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last")).where("_first < _last"))
    same = (F.col("kind") == F.col("_kind")) & F.col("id").eqNullSafe(F.col("_id"))
    return ids.join(shared, same, "left_semi").distinct().join(live, "batch_id")


def _with_standing_decisions(state: DataFrame, saved: DataFrame) -> DataFrame:
    """Take over saved decisions on batches before the first difference."""
    before = saved.select("batch_id", F.col("batch_start").alias("_start"), F.col("contents").alias("_contents"),
                          F.col("state").alias("_saved"))
    place = F.struct(F.least("batch_start", "_start").alias("batch_start"), "batch_id")
    first = state.join(before, "batch_id", "full").where(~F.col("contents").eqNullSafe(F.col("_contents"))).agg(
        F.min(place).alias("place")).first()["place"]
    stands = F.lit(True) if first is None else F.struct("batch_start", "batch_id") < F.struct(
        F.lit(first["batch_start"]).alias("batch_start"), F.lit(first["batch_id"]).alias("batch_id"))
    return state.join(before, "batch_id", "left").withColumn("state", F.coalesce(F.when(stands, F.col("_saved")), "state"))


def _one_round(state: DataFrame, usage: DataFrame, ids: DataFrame) -> DataFrame:
    order = ["batch_start", "batch_id"]
    s = state.select("batch_id", "state")
    accepted = F.col("state") == F.lit(ACCEPT)
    open_or_accepted = F.col("state").isNull() | accepted

    # units taken by earlier batches of the same product: only accepted ones
    # (best case) and accepted or undecided ones (worst case)
    u = running_totals(usage.join(s, "batch_id"), ["product_id"], order,
                       {"_low": F.when(accepted, F.col("units")),
                        "_high": F.when(open_or_accepted, F.col("units"))})
    stock_rows = (u.select("batch_id", "state",
                           (F.col("stock_qty") - F.col("_high") - F.col("units") >= 0).alias("_fits_worst"),
                           (F.col("stock_qty") - F.col("_low") - F.col("units") < 0).alias("_short_best"))
                  .where(F.col("state").isNull())
                  .groupBy("batch_id")
                  .agg(F.min(F.col("_fits_worst").cast("int")).alias("_fits"),
                       F.max(F.col("_short_best").cast("int")).alias("_short")))

    by_id = Window.partitionBy("kind", "id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    i = ids.join(s, "batch_id")
    id_rows = (i.select("batch_id", "state",
                        F.count(F.when(accepted, 1)).over(by_id).alias("_taken"),
                        F.count(F.when(open_or_accepted, 1)).over(by_id).alias("_maybe"))
               .where(F.col("state").isNull())
               .groupBy("batch_id")
               .agg(F.max("_taken").alias("_taken"), F.max("_maybe").alias("_maybe")))

    nxt = (state.join(stock_rows, "batch_id", "left").join(id_rows, "batch_id", "left")
           .select("batch_id", "batch_start", "contents",
                   F.when(F.col("state").isNotNull(), F.col("state"))
                   .when((F.coalesce("_short", F.lit(0)) > 0) | (F.coalesce("_taken", F.lit(0)) > 0),
                         F.lit(REJECT))
                   .when((F.coalesce("_fits", F.lit(1)) == 1) & (F.coalesce("_maybe", F.lit(0)) == 0),
                         F.lit(ACCEPT))
                   .alias("state")))
    return nxt


def _save_round(state: DataFrame, work: str, rnd: int) -> DataFrame:
    spark = state.sparkSession
    path = f"{work}/rounds/round={rnd:06d}"
    state.write.mode("overwrite").parquet(path)
    one_row(spark, done=F.lit(True)).write.mode("overwrite").parquet(f"{work}/rounds/_done/round={rnd:06d}")
    return spark.read.parquet(path)


def _last_round(spark: SparkSession, work: str) -> tuple[int, DataFrame | None]:
    done = read_if_there(spark, f"{work}/rounds/_done")
    rnd = done.agg(F.max("round")).first()[0] if done is not None else None
    if rnd is None:
        return 0, None
    return int(rnd), spark.read.parquet(f"{work}/rounds/round={int(rnd):06d}")


def accepted_rows(decisions: DataFrame, orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders and lines of accepted batches, each with its batch's place in
    the arrival order (batch_start, batch_id) where decisions have one."""
    place = [c for c in ("batch_start", "batch_id") if c in decisions.columns]
    ok = decisions.where(F.col("accepted")).select(*place)
    new_orders = (orders.drop("batch_start").join(ok, "batch_id")
                  .select("order_id", "customer_id", "order_date", "status",
                          F.col("total_amount").cast("decimal(12,2)").alias("total_amount"), *place))
    new_items = items.join(ok, "batch_id").select("item_id", "order_id", "product_id", "quantity",
                                                  "unit_price", "discount_pct", *place)
    return new_orders, new_items


def apply_accepted(decisions: DataFrame, orders: DataFrame, items: DataFrame,
                   store_orders: DataFrame, store_lines: DataFrame,
                   products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store tables after the accepted batches: orders, lines, products."""
    new_orders, new_items = (df.drop("batch_start", "batch_id")
                             for df in accepted_rows(decisions, orders, items))
    return (append_rows(store_orders.select(*new_orders.columns), new_orders),
            append_rows(store_lines.select(*new_items.columns), new_items),
            decrement_stock(products, new_items))


def stock_changes(decisions: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose stock accepted batches lowered, before and after."""
    ok = decisions.where(F.col("accepted")).select("batch_id")
    taken = (items.join(ok, "batch_id", "left_semi").groupBy("product_id")
             .agg(F.sum("quantity").cast("bigint").alias("units_taken")))
    return (products.select("product_id", "stock_qty").join(taken, "product_id", "inner")
            .select("product_id", F.col("stock_qty").alias("stock_before"), "units_taken",
                    (F.col("stock_qty") - F.col("units_taken")).cast("bigint").alias("stock_after")))


def store_after(decisions: DataFrame, orders: DataFrame, items: DataFrame,
                store_orders: DataFrame, store_lines: DataFrame, products: DataFrame,
                batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The store as it stood right after ``batch_id`` in arrival order.

    Decisions carry each batch's place in the order (batch_start, batch_id),
    so the state after any batch is the base tables plus the accepted
    batches up to it; no per-batch copy of the store is needed.
    """
    start = decisions.where(F.col("batch_id") == F.lit(batch_id)).select("batch_start").first()
    if start is None:
        raise ValueError(f"batch {batch_id} has no decision")
    ts = start["batch_start"]
    upto = decisions.where((F.col("batch_start") < F.lit(ts))
                           | ((F.col("batch_start") == F.lit(ts))
                              & (F.col("batch_id") <= F.lit(batch_id))))
    return apply_accepted(upto, orders, items, store_orders, store_lines, products)
