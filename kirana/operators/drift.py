"""How much the values of a table's columns differ between two versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.running import running_totals


def _cells(df: DataFrame, old: int) -> DataFrame:
    nothing = F.lit(None)
    return df.select(F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        (nothing if kind == "string" else F.nanvl(F.col(c).cast("double"), nothing)).cast("double").alias("number"),
        (F.col(c) if kind == "string" else nothing).cast("string").alias("text")) for c, kind in df.dtypes]))).select(
        "col.*", F.lit(old).alias("old"), F.lit(1 - old).alias("new"))


def column_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per column of ``old``: the missing share on both sides in
    percent, and the gap between the values that aren't missing.

    ``new`` has the same columns with the same types. For texts the gap is
    half the sum of the differences between the shares that each text has; for
    numbers it is the largest difference between the shares of values up to
    any point (the two-sample Kolmogorov-Smirnov distance). Nulls and NaN are
    missing. A share of no rows, and a gap to no values, are null.

    Values are counted before anything else, so a frequent one is a single
    row, and ranks are running sums over ranges of these counts.
    """
    counts = _cells(old, 1).unionAll(_cells(new, 0)).groupBy("column_name", "number", "text").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    # missing values come first in this order
    ranked = running_totals(counts, ["column_name"], ["number", "text"], {"old_before": F.col("old"), "new_before": F.col("new")})
    missing = F.col("number").isNull() & F.col("text").isNull()
    totals = ranked.groupBy("column_name").agg(*[x for side in ("old", "new") for x in (
        F.sum(side).alias(f"{side}_rows"), F.sum(F.when(missing, F.col(side)).otherwise(0)).alias(f"{side}_missing"))])

    def share(count, side):
        return F.try_divide(count.cast("double"), F.col(f"{side}_rows") - F.col(f"{side}_missing"))

    up_to = [share(F.col(f"{side}_before") + F.col(side) - F.col(f"{side}_missing"), side) for side in ("old", "new")]
    apart = F.abs(share(F.col("old"), "old") - share(F.col("new"), "new"))
    gaps = ranked.where(~missing).join(F.broadcast(totals), "column_name").groupBy("column_name").agg(  # a row per column
        F.coalesce(F.max(F.when(F.col("text").isNull(), F.abs(up_to[0] - up_to[1]))),
                   F.sum(F.when(F.col("text").isNotNull(), apart)) / 2).alias("gap"))
    names = old.sparkSession.createDataFrame([(c,) for c in old.columns], "column_name string")
    return names.join(totals, "column_name", "left").join(gaps, "column_name", "left").select(
        "column_name", *[(100 * F.try_divide(F.col(f"{side}_missing").cast("double"), F.col(f"{side}_rows"))).alias(
            f"{side}_missing_pct") for side in ("old", "new")], "gap")
