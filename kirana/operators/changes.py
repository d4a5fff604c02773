"""Table changes as batch transformations: defaults, appends, stock moves.

Spark tables take no UPDATE or DEFAULT clauses, so changes are functions
from input DataFrames to new DataFrames that a job writes as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column defaults of the order store for omitted columns.
STORE_DEFAULTS = {
    "buyers": {"is_premium": False},
    "products": {"stock_qty": 0},
    "order_headers": {"status": "Pending"},
    "order_lines": {"discount_pct": 0},
}


def stack_by_name(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column name; a column a frame lacks is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def apply_defaults(df: DataFrame, target: DataFrame, defaults: dict) -> DataFrame:
    """Shape ``df`` like ``target``: add omitted columns with their default
    (null when none), cast to the target's types, in the target's order.

    Only omitted columns take the default; an explicit null stays null.
    """
    cols = []
    for field in target.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_rows(table: DataFrame, new: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Table with ``new`` rows appended by column name, defaults filled."""
    return table.unionByName(apply_defaults(new, table, defaults or {}))


def decrement_stock(products: DataFrame, deltas: DataFrame, key: str = "product_id",
                    quantity: str = "quantity") -> DataFrame:
    """Lower ``stock_qty`` by the summed ``quantity`` per product of ``deltas``.

    Deltas are summed per product first (one row per key before the join);
    products without a delta keep their stock.
    """
    summed = deltas.groupBy(key).agg(F.sum(quantity).alias("_delta"))
    return (products.join(summed, key, "left")
            .withColumn("stock_qty", (F.col("stock_qty") - F.coalesce("_delta", F.lit(0)))
                        .cast(products.schema["stock_qty"].dataType))
            .select(*products.columns))
