"""Profiling of a table: shape, columns, nulls, duplicates and statistics.

Every per-column figure is computed by one aggregate over the wide table
and then unpivoted, so a profile is one scan plus (for exact quartiles) the
distributed rank computation of ``quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.quantiles import exact_quantiles, numeric_columns


def _columns(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def column_kind(data_type: T.DataType) -> str:
    """"numeric", "text" or "other" for a Spark type."""
    if isinstance(data_type, T.NumericType):
        return "numeric"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    return "other"


def select_by_type(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """(column_name, kind) for every column; depends only on the schema."""
    rows = [(f.name, column_kind(f.dataType)) for f in df.schema.fields
            if f.name not in exclude]
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string")


def table_shape(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Row count and number of columns (leaving out ``exclude``)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(_columns(df, exclude))).cast("int").alias("column_count"))


def missing_total(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Null cells over all columns and rows; NaN is not null."""
    cols = _columns(df, exclude)
    per_row = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    return df.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("missing_cells"))


def count_distinct_values(df: DataFrame, column: str = "category") -> DataFrame:
    """Distinct non-null values of one column, compared exactly."""
    return df.agg(F.count_distinct(column).alias("distinct_values"))


def count_duplicate_rows(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Rows, distinct rows and copies, comparing every column but ``exclude``.

    Grouping treats nulls as equal and NaN as equal to NaN. The per-group
    counts are partial aggregates, so a row copied many times costs one row
    per task before the shuffle.
    """
    groups = df.groupBy(*_columns(df, exclude)).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))


def count_duplicate_keys(df: DataFrame, keys: str = "product_id") -> DataFrame:
    """Rows, distinct key values (null counts once) and repeats of a key."""
    k = F.col(keys)
    return (df.agg(F.count(F.lit(1)).alias("rows"),
                   (F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0)))
                   .cast("bigint").alias("distinct_keys"))
            .select("rows", F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))
            .withColumn("duplicate_keys", F.col("rows") - F.col("distinct_keys")))


def most_frequent(df: DataFrame, column: str = "category", n: int = 20) -> DataFrame:
    """The ``n`` most common non-null values with counts and a 1-based rank.

    Equal counts order by value; the limit sits next to the sort so Spark
    keeps a bounded top-k per task.
    """
    top = (df.where(F.col(column).isNotNull())
           .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
           .orderBy(F.desc("row_count"), F.asc(column))
           .limit(n))
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc(column)))
    return top.select(column, "row_count", rank.cast("int").alias("rank"))


def first_rows(df: DataFrame, order: str = "row_no", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``."""
    return df.orderBy(F.asc(order)).limit(n)


def last_rows(df: DataFrame, order: str = "row_no", n: int = 5) -> DataFrame:
    """The last ``n`` rows by ``order``, returned in ascending order."""
    return df.orderBy(F.desc(order)).limit(n).orderBy(F.asc(order))


def profile(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: position, type, counts, null share and statistics.

    Statistics (mean, sample standard deviation, min, quartiles, max) are
    over non-null, non-NaN values of numeric columns and null for others.
    ``null_pct`` is rounded half to even to two places.
    """
    cols = _columns(df, exclude)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in numeric_columns(df) if c in cols]

    def clean(c):
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"nn{i}")]
        if c in numeric:
            aggs += [F.avg(clean(c)).alias(f"mean{i}"), F.stddev_samp(clean(c)).alias(f"std{i}"),
                     F.min(clean(c)).alias(f"min{i}"), F.max(clean(c)).alias(f"max{i}")]
    wide = df.agg(*aggs)

    def stat(i, c, name):
        return F.col(f"{name}{i}") if c in numeric else F.lit(None).cast("double")

    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(kinds[c].simpleString()).alias("data_type"),
                 F.col(f"nn{i}").alias("non_null"),
                 stat(i, c, "mean").alias("mean"), stat(i, c, "std").alias("std"),
                 stat(i, c, "min").alias("min"), stat(i, c, "max").alias("max"))
        for i, c in enumerate(cols)]))
    summary = (wide.select("_rows", per_column.alias("_c")).select("_rows", "_c.*")
               .withColumn("nulls", F.col("_rows") - F.col("non_null"))
               .withColumn("null_pct", F.when(F.col("_rows") > 0, F.bround(
                   F.lit(100.0) * F.col("nulls") / F.col("_rows"), 2))))
    quarts = exact_quantiles(df, numeric, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return (summary.join(F.broadcast(quarts), "column_name", "left")
            .select("column_name", F.col("position").cast("int"), "data_type",
                    F.col("non_null").cast("bigint"), F.col("nulls").cast("bigint"),
                    "null_pct", "mean", "std", "min", "q1", "median", "q3", "max")
            .orderBy("position"))


def list_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """(position, column_name) with positions from 1; schema only."""
    rows = [(i + 1, c) for i, c in enumerate(_columns(df, exclude))]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string")


def column_types(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """(column_name, data_type) as ``DataFrame.dtypes`` names them; schema only."""
    rows = [(c, t) for c, t in df.dtypes if c not in exclude]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def missing_report(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Columns that have nulls: null count and share (half to even, 2 places),
    most nulls first. One aggregate over the table."""
    cols = _columns(df, exclude)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, nulls bigint, null_pct double")
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(cols)])).alias("_c")).select("_rows", "_c.*")
    return (long.where(F.col("nulls") > 0)
            .select("column_name", "nulls",
                    F.bround(F.lit(100.0) * F.col("nulls") / F.col("_rows"), 2).alias("null_pct"))
            .orderBy(F.desc("nulls"), F.asc("column_name")))
