"""Loading jobs for listing export folders (raw delimited text files).

An export root holds one folder per export; each folder has a
tab-separated file per category (``<category>.csv``), a comma-separated
``Combined_dataset.csv`` with all rows again, and other files that are not
data. Jobs take the export root and return text columns named by the
files' headers.
"""

from __future__ import annotations

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.text import normalize_name
from kirana.sources.delimited import LoadReport, listed_files, named_values, parse_export, read_fields

log = logging.getLogger(__name__)

COMBINED_FILE = "Combined_dataset.csv"
# Files with this in their path are versions of the combined file.
COMBINED_MARK = "Combined_dataset"
# Column order of the listing export format; columns outside it follow.
EXPORT_COLUMNS = ["product_id", "title", "category", "initial_price", "discount",
                  "final_price", "rating", "ratings_count", "brand", "sizes", "colour"]


def _ordered(names: list[str]) -> list[str]:
    known = [c for c in EXPORT_COLUMNS if c in names]
    return known + [c for c in names if c not in EXPORT_COLUMNS]


def source_file_name(file_name):
    """Base name of a file with every ".csv" removed ("a.csv.csv" -> "a")."""
    return F.regexp_replace(F.element_at(F.split(file_name, "/"), -1), r"\.csv", "")


def combined_listing_load(spark: SparkSession, root: str) -> DataFrame:
    """Records of every combined (comma-separated) export file under ``root``."""
    export = parse_export(spark, root, ",", glob=COMBINED_FILE)
    df = named_values(export)
    report = export.report()
    report.files_listed = listed_files(spark, root, COMBINED_FILE)
    log.info("combined listing files: %d files (%d skipped), %d rows, %d columns, "
             "%d malformed lines dropped", report.files, report.files_skipped, report.rows,
             report.columns, report.dropped_records)
    _warn_of_broken(report)
    return df.select("file_name", "line_no", *_ordered(export.names))


def _warn_of_broken(report: LoadReport) -> None:
    if report.broken_files:
        log.warning("left out files that could only be read in part: %s", ", ".join(report.broken_files))


def folder_listing_load(spark: SparkSession, root: str) -> DataFrame:
    """Records of every per-category (tab-separated) file, tagged and stacked.

    Files whose name ends in ".csv" are read except the combined file;
    ``source_file`` is the base name without ".csv". Files are stacked by
    column name; a column a file lacks is null.
    """
    export = parse_export(spark, root, "\t", glob="*.csv", exclude=COMBINED_MARK)
    out = named_values(export).select("file_name", "line_no",
                    source_file_name(F.col("file_name")).alias("source_file"),
                    *_ordered(export.names))
    report = export.report()
    report.files_listed = listed_files(spark, root, "*.csv", COMBINED_MARK)
    sources = out.agg(F.count_distinct("source_file").alias("n")).first()["n"]
    log.info("listing folder: %d files merged (%d unreadable skipped), %d rows, "
             "%d columns, %d distinct source files, %d malformed lines dropped",
             report.files, report.files_skipped, report.rows, report.columns + 1,
             sources, report.dropped_records)
    _warn_of_broken(report)
    return out


def header_names(listing_files: DataFrame) -> DataFrame:
    """Trimmed, lower-cased header names of every ``.csv`` export file.

    Reads line 1 of each file from a table of raw lines (file_name, line_no,
    text); the combined file is comma-separated, the others tab-separated.
    ``collides`` marks names that two fields of one file share.
    """
    headers = listing_files.where((F.col("line_no") == 1) & F.col("file_name").endswith(".csv"))
    combined = F.element_at(F.split("file_name", "/"), -1) == COMBINED_FILE

    @F.pandas_udf("array<string>")
    def fields(text: pd.Series, comma: pd.Series) -> pd.Series:
        return pd.Series([read_fields(t or "", "," if c else "\t", '"')[0] for t, c in zip(text, comma)])

    named = (headers.select("file_name", F.posexplode(fields("text", combined)).alias("pos", "raw_name"))
             .select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                     "raw_name", normalize_name(F.col("raw_name")).alias("name")))
    same = Window.partitionBy("file_name", "name")
    return named.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of every export file in the ``listing_files`` table."""
    from kirana.sources import tables as t
    return header_names(t.listing_files(spark, data_dir))
