"""Exact and approximate quantiles of numeric columns.

``exact_quantiles`` gives the interpolated percentiles that pandas'
``describe`` and ``median`` give, without gathering a column in one task:

1. the columns are unpivoted to (column, value) and reduced to counts per
   distinct value (a map-side partial aggregate, so a value held by a third
   of the rows becomes one row);
2. ranks come from ``running.running_totals`` over those counts: range
   partitions on (column, value), running counts inside each partition,
   and per-partition offsets;
3. the rows whose rank interval contains a wanted rank are kept -- at most
   two per quantile and column -- and interpolated.

``approx_quantiles`` uses ``percentile_approx`` (a mergeable sketch) for
profiling at a fixed relative rank error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.running import running_totals


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of integer, decimal and floating columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def _values_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-null, non-NaN numeric cell."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    return (df.select(cells.alias("_cell")).select("_cell.*")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def value_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values per column with the number of values below each.

    Returns (column_name, value, cnt, rank_before, n) where ``rank_before``
    counts the values of the column smaller than ``value`` and ``n`` is the
    column's count of non-null, non-NaN values.
    """
    counts = (_values_long(df, columns)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = running_totals(counts, ["column_name"], ["value"], {"rank_before": F.col("cnt")})
    # one row per column
    n = ranked.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    return ranked.join(F.broadcast(n), "column_name")


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Interpolated quantiles of each column over its non-null, non-NaN values.

    One row per requested column, in the order given, with one double column
    per probability (named by ``names``). A column without values gives
    nulls. Matches linear interpolation between closest ranks.
    """
    spark = df.sparkSession
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    listing = spark.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    if not columns:
        return listing.select("column_name", *[F.lit(None).cast("double").alias(n) for n in names])
    ranks = value_ranks(df, columns)
    n1 = F.col("n") - 1
    wanted = []
    for p in probs:
        pos = n1 * F.lit(float(p))
        wanted += [F.floor(pos), F.ceil(pos)]
    lo_hi = F.array(*wanted)
    hit = F.exists(lo_hi, lambda r: (F.col("rank_before") <= r)
                   & (r < F.col("rank_before") + F.col("cnt")))
    hits = ranks.where(hit)

    def value_at(rank):
        inside = (F.col("rank_before") <= rank) & (rank < F.col("rank_before") + F.col("cnt"))
        return F.max(F.when(inside, F.col("value")))

    aggs = []
    for p, name in zip(probs, names):
        pos = n1 * F.lit(float(p))
        lo, hi = value_at(F.floor(pos)), value_at(F.ceil(pos))
        frac = F.first(pos - F.floor(pos))
        aggs.append((lo + (hi - lo) * frac).alias(name))
    result = hits.groupBy("column_name").agg(*aggs)
    return (listing.join(F.broadcast(result), "column_name", "left")
            .orderBy("_pos").drop("_pos"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     names: list[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from ``percentile_approx``; rank error at most 1/accuracy."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    if not columns:
        return df.sparkSession.createDataFrame(
            [], T.StructType([T.StructField("column_name", T.StringType())]
                             + [T.StructField(n, T.DoubleType()) for n in names]))
    long = _values_long(df, columns)
    sketch = (long.groupBy("column_name")
              .agg(F.percentile_approx("value", list(probs), accuracy).alias("_q")))
    listing = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (listing.join(sketch, "column_name", "left")
            .orderBy("_pos")
            .select("column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def rank_error_bound(accuracy: int) -> float:
    """Largest rank error, as a share of the count, of ``approx_quantiles``."""
    return 1.0 / accuracy if accuracy > 0 else math.inf
