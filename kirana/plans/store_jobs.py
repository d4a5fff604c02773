"""Order-store integrity jobs: audit, validated load, sanity checks, layout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import quality
from kirana.session import output_dir
from kirana.sources import tables as t
from kirana.sources.layout import read_orders_layout, write_store_layout

log = logging.getLogger(__name__)

STORE_TABLES = ["buyers", "products", "order_headers", "order_lines"]


def store_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: t.read_table(spark, data_dir, name) for name in STORE_TABLES}


def load_store(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the kept rows of each table and the rejected rows with their rules.

    Tables load parent-first (buyers and products, then orders, then lines)
    and each child's references are checked against the parent rows kept
    on disk, so a rejected buyer also rejects its orders and their lines.
    Each row is written once, into the folder of kept or of rejected rows
    (see ``loaded_rows``). A rerun overwrites the previous load. Returns
    (table_name, rows_in, rows_kept, rows_rejected).
    """
    spark = next(iter(raw.values())).sparkSession
    kept: dict[str, DataFrame] = {}
    counts = []
    for rules in quality.STORE_RULES:
        name = rules.name
        (quality.checked_rows(raw[name], rules, kept).withColumn("kept", F.size("_rules") == 0)
         .write.mode("overwrite").partitionBy("kept").parquet(f"{out_dir}/{name}"))
        kept[name] = loaded_rows(spark, out_dir, name)
        for kind, df in (("rows_in", raw[name]), ("rows_kept", kept[name]),
                         ("rows_rejected", loaded_rows(spark, out_dir, name, kept=False))):
            counts.append(df.agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    return (stacked.groupBy("table_name")
            .agg(*[F.sum(F.when(F.col("kind") == k, F.col("n"))).cast("bigint").alias(k)
                   for k in ("rows_in", "rows_kept", "rows_rejected")]))


def loaded_rows(spark: SparkSession, out_dir: str, name: str, kept: bool = True) -> DataFrame:
    """The rows of a loaded table: those kept, in their declared types, or
    those rejected, with the rules they break and the row as it was given."""
    rows = spark.read.parquet(f"{out_dir}/{name}").where(F.col("kept") == kept).drop("kept")
    return t.as_declared(rows, name) if kept else rows


def order_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the four raw tables into the session's work folder.

    The output folder is named after the input folder, so a rerun replaces
    the previous load.
    """
    out_dir = output_dir(spark, "order-store", data_dir)
    result = load_store(store_tables(spark, data_dir), out_dir)
    log.info("order store loaded into %s", out_dir)
    return result


def order_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit(store_tables(spark, data_dir))


def order_store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = store_tables(spark, data_dir)
    return quality.sanity_checks(s["buyers"], s["products"], s["order_headers"],
                                 s["order_lines"])


def order_store_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filter-friendly layout and return the orders read back."""
    out_dir = output_dir(spark, "order-layout", data_dir)
    write_store_layout(store_tables(spark, data_dir), out_dir)
    return read_orders_layout(spark, out_dir)
