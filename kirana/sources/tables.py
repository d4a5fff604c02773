"""Readers for the Parquet tables of the order store and the listings.

Each reader names its columns explicitly so that the scan reads only what a
job uses (Catalyst prunes further) and so that a table with extra columns
still yields the documented schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUYER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city",
                 "state", "join_date", "is_premium"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand",
                   "unit_price", "stock_qty"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status",
                 "total_amount"]
LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_pct"]
BATCH_COLUMNS = ["batch_id", "received_at", "order_id", "customer_id",
                 "order_date", "status", "total_amount", "lines"]
FEED_COLUMNS = ["row_no", *ORDER_COLUMNS]
LISTING_COLUMNS = ["row_no", "product_id", "title", "category",
                   "initial_price", "discount", "final_price", "rating",
                   "ratings_count", "brand", "seller", "url"]
LISTING_FILE_COLUMNS = ["file_name", "line_no", "text"]

# Declared types of the order store. Ids are 64-bit; money is decimal.
STORE_SCHEMAS = {
    "buyers": T.StructType([
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("is_premium", T.BooleanType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("stock_qty", T.IntegerType()),
    ]),
    "order_headers": T.StructType([
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
    ]),
    "order_lines": T.StructType([
        T.StructField("item_id", T.LongType(), False),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
    ]),
}


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the declared columns and types of store table ``name``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in STORE_SCHEMAS[name].fields])


TABLE_COLUMNS = {
    "buyers": BUYER_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "order_headers": ORDER_COLUMNS,
    "order_lines": LINE_COLUMNS,
    "order_batches": BATCH_COLUMNS,
    "order_feed": FEED_COLUMNS,
    "listings": LISTING_COLUMNS,
    "listing_files": LISTING_FILE_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its documented columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if it doesn't exist. Any other failure to
    read it is an error, not an absence."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def one_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A single row of the given values, made without a Python worker."""
    return spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in values.items()])


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table with the given columns, made without a Python worker."""
    return one_row(spark, row=F.from_json(F.lit("{}"), schema)).where(F.lit(False)).select("row.*")


def buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buyers")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_headers")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_batches")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_files")
