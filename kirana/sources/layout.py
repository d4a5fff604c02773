"""Write store tables in a layout that lets filters skip files.

Parquet has no secondary indexes; the equivalent is a layout: directory
partitions for low-cardinality filter columns (status, state, category)
and files sorted on the range-filter column (order date, city), so that
row-group min/max statistics let the scan skip data.

Rows are range-partitioned on (partition column, sort column) before the
write, so each task writes a few files covering a narrow range instead of
every task writing a small file into every partition folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.tables import STORE_SCHEMAS

ORDER_SCHEMA = STORE_SCHEMAS["order_headers"]

# (partition column, sort column) per table.
STORE_LAYOUT = {
    "order_headers": ("status", "order_date"),
    "buyers": ("state", "city"),
    "products": ("category", "product_id"),
}


def write_for_filters(df: DataFrame, path: str, partition_by: str, sort_by: str,
                      partitions: int | None = None) -> None:
    """Write ``df`` partitioned by one column and sorted by another in files.

    The folders are named by a copy of the partition column, which itself
    stays in the files: folder names can't tell a null from an empty text,
    and since a file holds few values of the column, its statistics let a
    plain filter on the column skip it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{partition_by}_folder"
    (df.withColumn(folder, F.col(partition_by)).repartitionByRange(n, partition_by, sort_by)
     .sortWithinPartitions(folder, partition_by, sort_by)
     .write.mode("overwrite").partitionBy(folder).parquet(path))


def write_store_layout(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write orders by status (sorted by date), buyers by state (sorted by
    city) and products by category."""
    for name, (part, sort) in STORE_LAYOUT.items():
        write_for_filters(tables[name], f"{out_dir}/{name}", part, sort)


def read_orders_layout(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the orders back with their declared types and column order."""
    return (spark.read.schema(ORDER_SCHEMA)
            .option("basePath", f"{out_dir}/order_headers")
            .parquet(f"{out_dir}/order_headers")
            .select(*ORDER_SCHEMA.fieldNames()))
