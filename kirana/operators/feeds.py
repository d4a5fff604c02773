"""Orders as a sales channel sends them: text that has to be typed, checked
and merged into the order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.quality import ORDER_STATUSES

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def _typed(column: str, form: str, kind: str) -> Column:
    """Text of the given form as a value; null if it has another form or the
    value doesn't fit the type. Spaces at both ends don't count."""
    text = F.trim(F.col(column))
    return F.when(text.rlike(rf"\A(?:{form})\z"), text.try_cast(kind))


def typed_orders(feed: DataFrame) -> DataFrame:
    """Type each text row of an order feed and name the columns at fault.

    ``faults`` lists, joined by commas, the columns whose value is missing or
    doesn't fit its type, a status that isn't one of the store's, and a
    total below 0. ``accepted`` rows have none. ``given`` has the texts.
    """
    typed = feed.select(
        "row_no", _typed("order_id", "[+-]?[0-9]+", "bigint").alias("order_id"),
        _typed("customer_id", "[+-]?[0-9]+", "bigint").alias("customer_id"),
        _typed("order_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date").alias("order_date"), "status",
        _typed("total_amount", r"[+-]?[0-9]+(\.[0-9]+)?", "decimal(12,2)").alias("total_amount"),
        F.struct(*ORDER_COLUMNS).alias("given"))
    bad = {c: F.col(c).isNull() for c in ORDER_COLUMNS}
    bad["status"] = ~F.coalesce(F.col("status").isin(ORDER_STATUSES), F.lit(False))
    bad["total_amount"] = ~F.coalesce(F.col("total_amount") >= 0, F.lit(False))
    faults = F.concat_ws(",", *[F.when(test, F.lit(c)) for c, test in bad.items()])
    return typed.withColumn("accepted", faults == "").withColumn("faults", faults)


def first_sent(accepted: DataFrame) -> DataFrame:
    """Each different row of a typed feed once, with the row_no of its first delivery.

    Rows are spread by order before they are compared. Most differ, so comparing
    them where they are read would only hold a whole input split in one task's memory.
    """
    return accepted.select(*ORDER_COLUMNS, "row_no").repartition("order_id").groupBy(*ORDER_COLUMNS).agg(
        F.min("row_no").alias("row_no"))


def latest_states(accepted: DataFrame) -> DataFrame:
    """The latest state of each order of a typed feed. A row that equals an
    earlier one is a repeat delivery and doesn't count as later."""
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = first_sent(accepted).groupBy("order_id").agg(F.max(F.struct("row_no", *others)).alias("last"))
    return latest.select("order_id", *[F.col(f"last.{c}").alias(c) for c in others])


def merged_orders(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """The order table with the latest states in place of all rows of their
    orders, and all other rows as they are."""
    untouched = orders.select(*ORDER_COLUMNS).join(latest.select("order_id"), "order_id", "left_anti")
    return untouched.unionByName(latest.select(*ORDER_COLUMNS))


def with_arrival(rows: DataFrame, deliveries: DataFrame, span: int = 10_000) -> DataFrame:
    """Add when each feed row arrived (received_at): with the delivery that has
    the highest first_row_no up to its row_no, null if there is none.

    Rows and deliveries stand side by side in stretches of ``span`` row numbers,
    and each row takes the last delivery before it. Only the last delivery of a
    stretch goes on to later ones, so gaps between row numbers cost nothing.
    """
    def stretch(number: str) -> Column:
        return F.floor(F.col(number) / span)

    deliveries = deliveries.where("first_row_no is not null")
    lasts = deliveries.groupBy(stretch("first_row_no").alias("stretch")).agg(
        F.max(F.struct("first_row_no", "received_at")).alias("last"))
    stretches = rows.select(stretch("row_no").alias("stretch")).where("stretch is not null").distinct()
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (stretches.join(lasts, "stretch", "full")
               .select("stretch", F.last("last", ignorenulls=True).over(earlier).alias("brought")).where("brought is not null"))
    kind = rows.select(F.struct(*rows.columns).alias("row")).schema["row"].dataType
    brought = F.struct("first_row_no", "received_at")
    both = (rows.select(stretch("row_no").alias("stretch"), F.col("row_no").alias("at"), F.struct(*rows.columns).alias("row"),
                        F.lit(None).cast(deliveries.select(brought.alias("b")).schema["b"].dataType).alias("brought"))
            .unionByName(deliveries.select(stretch("first_row_no").alias("stretch"), F.col("first_row_no").alias("at"),
                                           F.lit(None).cast(kind).alias("row"), brought.alias("brought")))
            .unionByName(carried.select("stretch", (F.col("stretch") * span - 1).alias("at"), F.lit(None).cast(kind).alias("row"), "brought")))
    # deliveries come before the row of the same number
    before = Window.partitionBy("stretch").orderBy("at", F.col("brought").isNull(), "brought").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("brought", F.last("brought", ignorenulls=True).over(before)).where("row is not null").select(
        "row.*", "brought.received_at")


def order_states(accepted: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every state that a typed feed gives an order, and from when to when it
    held. A row that equals an earlier one is a repeat, not a state."""
    states = with_arrival(first_sent(accepted), deliveries)
    later = Window.partitionBy("order_id").orderBy("row_no")
    return states.select("row_no", *ORDER_COLUMNS, F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(later).alias("valid_to"), F.lead("row_no").over(later).isNull().alias("is_current"))


def feed_quality(typed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day of arrival: rows received, rejected and repeated, and the column
    that is most often at fault."""
    firsts = first_sent(typed.where("accepted")).select("row_no", F.lit(True).alias("new"))
    rows = with_arrival(typed.select("row_no", "accepted", F.split("faults", ",").alias("faults")), deliveries).join(firsts, "row_no", "left")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    days = rows.groupBy(day.alias("day")).agg(
        F.count("*").alias("received"), F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("accepted") & F.col("new").isNull()).alias("repeated"),
        *[F.count_if(F.array_contains("faults", c)).alias(f"bad_{c}") for c in ORDER_COLUMNS])
    most = F.greatest(*[f"bad_{c}" for c in ORDER_COLUMNS])
    top = F.coalesce(*[F.when((F.col(f"bad_{c}") == most) & (most > 0), F.lit(c)) for c in ORDER_COLUMNS])
    return days.select("day", "received", "rejected", "repeated", top.alias("top_fault"), most.alias("top_fault_rows"))
