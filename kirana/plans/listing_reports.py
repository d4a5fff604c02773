"""Listing jobs over a data folder holding the ``listings`` table.

``listings`` is the combined export as loaded: one row per file line, with
``row_no`` giving the file order. Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kirana.functions.text import clean_price, parse_number, strip_space
from kirana.operators import cleaning, lookalikes, profiling
from kirana.operators.drift import column_drift
from kirana.operators.quantiles import approx_quantiles, numeric_columns
from kirana.plans.listing_loads import combined_listing_load
from kirana.session import output_dir
from kirana.sources import tables as t
from kirana.sources.export import export_csv

log = logging.getLogger(__name__)

ORDER = "row_no"
REQUESTED_COLUMNS = ["product_id", "title", "rating", "ratings_count",
                     "initial_price", "discount", "final_price", "category",
                     "colour"]


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_present(t.listings(spark, data_dir), REQUESTED_COLUMNS, ORDER)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.select_by_type(t.listings(spark, data_dir), exclude=(ORDER,))


def listings_above_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listings_above_price(t.listings(spark, data_dir))


def listings_min_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listings_min_rating(t.listings(spark, data_dir))


def listings_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listings_in_category(t.listings(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_rows(t.listings(spark, data_dir), ORDER, 5)


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.last_rows(t.listings(spark, data_dir), ORDER, 5)


def most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.most_frequent(t.listings(spark, data_dir), "category", 20)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(t.listings(spark, data_dir), exclude=(ORDER,))


def missing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_total(t.listings(spark, data_dir), exclude=(ORDER,))


def count_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_distinct_values(t.listings(spark, data_dir), "category")


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_duplicate_rows(t.listings(spark, data_dir), exclude=(ORDER,))


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.count_duplicate_keys(t.listings(spark, data_dir), "product_id")


def listing_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile(t.listings(spark, data_dir), exclude=(ORDER,))


def approx_listing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = t.listings(spark, data_dir)
    return approx_quantiles(df, numeric_columns(df, exclude=(ORDER,)),
                            [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings (in-memory plan, no export)."""
    return cleaning.clean_listings(t.listings(spark, data_dir), ORDER)


def export_clean_listings(listings: DataFrame, base: str, order: str = ORDER):
    """Clean ``listings``, write them under ``base`` and report. ``order`` is
    the column that orders rows; if it is a struct, its fields are written.

    The cleaned rows are materialised once as Parquet (``base/cleaned``);
    the CSV export (``base/csv``), the report and the returned DataFrame all
    read that copy instead of re-running the cleaning. Returns
    (cleaned rows, cleaning report, export report).
    """
    spark = listings.sparkSession
    medians = cleaning.column_medians(listings, cleaning.numeric_columns(listings))
    report = cleaning.cleaning_report(listings, order, medians)
    cleaned = cleaning.clean_listings(listings, order, medians)
    if isinstance(listings.schema[order].dataType, StructType):
        cleaned = cleaned.select(f"{order}.*", *[c for c in cleaned.columns if c != order])
    cleaned.write.mode("overwrite").parquet(f"{base}/cleaned")
    cleaned = spark.read.parquet(f"{base}/cleaned")
    exported = export_csv(cleaned, f"{base}/csv", rows=report.rows_out)
    log.info("listing export: %d rows in, %d exact copies removed, %d repeated "
             "product ids removed; wrote %d rows x %d columns, %d bytes to %s",
             report.rows_in, report.removed_as_copies, report.removed_as_repeated_keys,
             exported.rows, exported.columns, exported.bytes_written, exported.path)
    return cleaned, report, exported


def clean_raw_exports(spark: SparkSession, root: str, base: str) -> DataFrame:
    """From the combined export files under ``root`` to one cleaned export.

    Reads the files, gives the columns types and cleans all records as one
    table, ordered by file name and line. Writes under ``base``.
    """
    records = combined_listing_load(spark, root)
    values = [c for c in records.columns if c not in ("file_name", "line_no")]
    # the records feed several passes, so keep them once
    records.select(F.struct("file_name", "line_no").alias("place"), *values).write.mode(
        "overwrite").parquet(f"{base}/records")
    typed = cleaning.typed_listings(spark.read.parquet(f"{base}/records"))
    return export_clean_listings(typed, base, order="place")[0]


def listing_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the listings, write them as CSV and report what was written."""
    cleaned, _, _ = export_clean_listings(t.listings(spark, data_dir),
                                          output_dir(spark, "listing-clean", data_dir))
    return cleaned


def listing_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.listing_summary(cleaned_listings(spark, data_dir))


def largest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.largest_totals(cleaned_listings(spark, data_dir), 10, ORDER)


def listing_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_bands(cleaned_listings(spark, data_dir))


def listing_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are listed again under another id in nearly the same words."""
    return lookalikes.lookalikes(t.listings(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, null or NaN, with their number and share."""
    listings = t.listings(spark, data_dir)
    # a NaN is filled like a null
    values = listings.select(*[F.nanvl(c, F.lit(None).cast(kind)).alias(c) if kind in ("double", "float") else F.col(c)
                               for c, kind in listings.dtypes if c != ORDER])
    return profiling.missing_report(values).toDF("column_name", "missing_count", "missing_pct")


def compared_values(listings: DataFrame) -> DataFrame:
    """The columns to compare between exports: numbers, also where they are
    given as text, and exact texts. A column that is lacking is null."""
    def number(name: str):
        if name not in listings.columns:
            return F.lit(None).cast("double")
        if listings.schema[name].dataType.typeName() != "string":
            return F.col(name).cast("double")
        return clean_price(name) if name == "final_price" else parse_number(strip_space(name))

    return listings.select(
        *[number(c).alias(c) for c in ("initial_price", "final_price", "discount", "rating", "ratings_count")],
        *[(F.col(c) if c in listings.columns else F.lit(None)).cast("string").alias(c) for c in ("category", "brand")])


def export_drift(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Which columns of the ``listings`` table differ most from those of the
    new combined export files under ``root``."""
    return column_drift(compared_values(t.listings(spark, data_dir)), compared_values(combined_listing_load(spark, root)))
