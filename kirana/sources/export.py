"""CSV export with a header, values written as they are."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's CSV writer trims values and escapes quotes with a backslash by
# default; these options keep values untouched and quote the standard way.
# An empty string is written as "" and a null as nothing, so the two stay
# apart when the file is read back.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass
class ExportReport:
    path: str
    rows: int
    columns: int
    bytes_written: int


def bytes_under(spark: SparkSession, path: str, glob: str = "*.csv") -> int:
    """Total size of the files under ``path`` that match ``glob``."""
    sizes = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path)
             .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")))
    return int(sizes.first()["n"])


def export_csv(df: DataFrame, path: str, rows: int | None = None) -> ExportReport:
    """Write ``df`` as a folder of CSV part files with a header.

    ``rows`` may be passed when the caller already knows the count (for
    example from a materialised table) to save a pass.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    spark = df.sparkSession
    if rows is None:
        rows = df.count()
    return ExportReport(path, int(rows), len(df.columns), bytes_under(spark, path))
