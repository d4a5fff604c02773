"""Cleaning of scraped product listings.

The steps run in a fixed order because the order changes the answer:
imputation comes before de-duplication (filled values can create new
copies), and coercion of the list price comes after text imputation (a
missing price becomes "Unknown" and then 0).

Row order is carried by an explicit column (``row_no``) because a
distributed table has no implicit order; "the first copy wins" means the
lowest ``row_no`` wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.text import clean_price, coerce_number, parse_number, strip_space
from kirana.operators.quantiles import exact_quantiles

LISTING_KEY_COLUMNS = ["product_id", "title", "rating", "ratings_count",
                       "initial_price", "discount", "final_price", "category"]
IMPUTED_NUMERIC = ["product_id", "discount", "rating", "ratings_count"]


# --- names, projections and filters -----------------------------------------

def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names (inner spaces stay).

    Raises ValueError when two columns would get the same name, instead of
    silently keeping an ambiguous table.
    """
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def select_present(df: DataFrame, wanted: list[str], keep_first: str | None = "row_no") -> DataFrame:
    """Keep ``keep_first`` and the wanted columns that exist, in wanted order."""
    existing = set(df.columns)
    cols = [c for c in wanted if c in existing and c != keep_first]
    lead = [keep_first] if keep_first and keep_first in existing else []
    return df.select(*lead, *cols)


def with_coerced_price(df: DataFrame, column: str = "initial_price") -> DataFrame:
    """Replace a text price by its numeric value (0 when unreadable)."""
    return df.withColumn(column, coerce_number(column, 0.0))


def _key_view(df: DataFrame) -> DataFrame:
    return select_present(with_coerced_price(df), LISTING_KEY_COLUMNS)


def listings_above_price(df: DataFrame, price: float = 500) -> DataFrame:
    """Listings whose coerced list price is strictly above ``price``."""
    return _key_view(df).where(F.col("initial_price") > F.lit(float(price)))


def listings_min_rating(df: DataFrame, rating: float = 4.0) -> DataFrame:
    """Listings rated at least ``rating``; a null or NaN rating counts as 0."""
    r = F.col("rating")
    effective = F.when(r.isNull() | F.isnan(r), F.lit(0.0)).otherwise(r)
    return _key_view(df).where(effective >= F.lit(float(rating)))


def listings_in_category(df: DataFrame, category: str = "tshirts") -> DataFrame:
    """Listings whose category equals ``category`` exactly."""
    return _key_view(df).where(F.col("category") == F.lit(category))


# --- cleaning steps -----------------------------------------------------------

def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated medians (non-null, non-NaN values), one per column.

    Only the small result (one number per column) reaches the driver.
    """
    rows = exact_quantiles(df, columns, [0.5], ["median"]).collect()
    return {r["column_name"]: r["median"] for r in rows}


def numeric_columns(df: DataFrame) -> list[str]:
    """The columns to fill with medians: those of the listing's figures that
    have a numeric type. A price or rating that is text is filled as text."""
    return [f.name for f in df.schema.fields if f.name in (*IMPUTED_NUMERIC, "initial_price")
            and isinstance(f.dataType, T.NumericType)]


def typed_listings(df: DataFrame) -> DataFrame:
    """Give listings read as text the types that their values have.

    product_id, discount and ratings_count become numbers, and anything else
    in them null. initial_price and rating become numbers if all of their
    values are; one pass over the table tells.
    """
    always = ["product_id", "discount", "ratings_count"]
    maybe = ["initial_price", "rating"]
    number = {c: parse_number(strip_space(c)) for c in always + maybe}
    others = df.agg(*[F.count(F.when(F.col(c).isNotNull() & number[c].isNull(), 1)).alias(c) for c in maybe]).first()
    return df.withColumns({c: number[c] for c in always + [c for c in maybe if others[c] == 0]})


def impute_median(df: DataFrame, columns: list[str],
                  medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill nulls and NaN of numeric ``columns`` with their medians, as doubles."""
    medians = medians if medians is not None else column_medians(df, columns)
    filled = {}
    for c in columns:
        v = F.col(c).cast("double")
        filled[c] = F.when(v.isNull() | F.isnan(v), F.lit(medians.get(c)).cast("double")).otherwise(v)
    return df.withColumns(filled)


def impute_text(df: DataFrame, value: str = "Unknown",
                exclude: tuple[str, ...] = ()) -> DataFrame:
    """Fill nulls of every text column with ``value``."""
    text = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    return df.fillna(value, subset=text) if text else df


def drop_duplicate_rows(df: DataFrame, order: str = "row_no") -> DataFrame:
    """Keep the lowest-``order`` row of each set of rows equal elsewhere."""
    others = [c for c in df.columns if c != order]
    return (df.groupBy(*others).agg(F.min(order).alias(order))
            .select(*df.columns))


def keep_first_by_key(df: DataFrame, key: str = "product_id", order: str = "row_no") -> DataFrame:
    """Keep the lowest-``order`` row of each key.

    A sort aggregate of ``min(struct(order, ...))`` keeps one row per key in
    each task before the shuffle, so a key held by a third of the rows does
    not gather in one task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    return (df.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_first"))
            .select(F.col(key), *[F.col(f"_first.{c}").alias(c) for c in [order] + others])
            .select(*df.columns))


def renumber_rows(df: DataFrame, order: str = "row_no", name: str = "position") -> DataFrame:
    """Add consecutive positions from 0 in ``order``.

    Uses the range-partitioned running count, so no single task numbers the
    whole table (a window without a partition would).
    """
    from kirana.operators.running import running_totals
    return (running_totals(df.withColumn("_all", F.lit(0)), ["_all"], [order],
                           {name: F.lit(1)})
            .drop("_all"))


def assign_quantity(key, low: int = 1, high: int = 5, seed: int = 42):
    """Repeatable integer from ``low`` to ``high`` derived from a key.

    The first eight hex digits of md5("seed:key") modulo the range size; the
    key is written as a decimal with one place so that it prints the same
    in every engine. Independent of partitioning, unlike ``rand(seed)``.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("decimal(20,1)").cast("string"))
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.pmod(bucket, F.lit(high - low + 1)) + F.lit(low)).cast("int")


def add_sale_columns(df: DataFrame) -> DataFrame:
    """Add final_price_clean (or the list price), quantity and total_amount."""
    if "final_price" in df.columns:
        price = F.coalesce(clean_price("final_price"), F.col("initial_price").cast("double"))
    else:
        price = F.col("initial_price").cast("double")
    return (df.withColumn("final_price_clean", price)
            .withColumn("quantity", assign_quantity("product_id"))
            .withColumn("total_amount", F.col("final_price_clean") * F.col("quantity")))


@dataclass
class CleaningReport:
    """Rows before cleaning, after dropping copies, and after keeping the
    first row of each product id."""
    rows_in: int = 0
    rows_after_row_dedup: int = 0
    rows_out: int = 0

    @property
    def removed_as_copies(self) -> int:
        return self.rows_in - self.rows_after_row_dedup

    @property
    def removed_as_repeated_keys(self) -> int:
        return self.rows_after_row_dedup - self.rows_out


def imputed_listings(df: DataFrame, order: str = "row_no",
                     medians: dict[str, float | None] | None = None) -> DataFrame:
    """Steps 1 to 3: numeric medians, text "Unknown", and list price and
    rating as numbers where they are text."""
    out = impute_median(df, numeric_columns(df), medians)
    out = impute_text(out, "Unknown", exclude=(order,))
    for column in ("initial_price", "rating"):
        if dict(df.dtypes).get(column) == "string":
            out = with_coerced_price(out, column)
    return out


def clean_listings(df: DataFrame, order: str = "row_no",
                   medians: dict[str, float | None] | None = None) -> DataFrame:
    """The whole cleaning: impute, coerce, de-duplicate, derive sale columns.

    Keeping the first row of every product id after dropping exact copies
    yields the same rows as keeping the first row of every product id
    directly (the first row of a key is never a later copy), so the returned
    plan runs one aggregate; ``cleaning_report`` counts both steps.
    """
    imputed = imputed_listings(df, order, medians)
    return add_sale_columns(keep_first_by_key(imputed, "product_id", order))


def cleaning_report(df: DataFrame, order: str = "row_no",
                    medians: dict[str, float | None] | None = None) -> CleaningReport:
    """Rows before cleaning and after each de-duplication step."""
    imputed = imputed_listings(df, order, medians)
    others = [c for c in imputed.columns if c != order]
    copies = imputed.groupBy(*others).agg(F.count(F.lit(1)).alias("_n"))
    row = copies.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_in"),
                     F.count(F.lit(1)).alias("after_rows"),
                     F.count_distinct("product_id").alias("_keys"),
                     F.max(F.col("product_id").isNull().cast("int")).alias("_null_key")).first()
    keys = (row["_keys"] or 0) + (row["_null_key"] or 0)
    return CleaningReport(int(row["rows_in"]), int(row["after_rows"]), int(keys))


def listing_summary(cleaned: DataFrame) -> DataFrame:
    """One-row summary of cleaned listings."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("category").alias("total_categories"),
        F.lit(len(cleaned.columns)).cast("int").alias("columns"),
        F.avg("initial_price").alias("avg_price"),
        F.min("initial_price").cast("double").alias("min_price"),
        F.max("initial_price").cast("double").alias("max_price"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating") >= 4.0, 1)).alias("rated_4_plus"),
        F.avg("discount").alias("avg_discount"),
        F.max("discount").cast("double").alias("max_discount"))


def largest_totals(cleaned: DataFrame, n: int = 10, order: str = "row_no") -> DataFrame:
    """The ``n`` rows with the highest total_amount; ties to the lower row."""
    return (cleaned.orderBy(F.desc_nulls_last("total_amount"), F.asc(order))
            .limit(n)
            .select(order, "title", "category", "final_price_clean", "quantity",
                    "total_amount"))


def price_bands(cleaned: DataFrame, width: float = 500.0) -> DataFrame:
    """Cleaned listings per category and sale-price band of ``width`` rupees:
    listing count, mean discount and mean sale price.

    The band is the lower bound, ``floor(price / width) * width``; a null
    price forms its own band.
    """
    band = (F.floor(F.col("final_price_clean") / F.lit(width)) * F.lit(width)).cast("double")
    return (cleaned.groupBy("category", band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("discount").alias("avg_discount"),
                 F.avg("final_price_clean").alias("avg_price")))
