"""Load listing export files as they land in a watched folder.

A file-source stream picks up new ``*.csv`` files (never the combined
file); every micro-batch holds whole files, so each batch is parsed with
the same header-driven loader as the batch job and appended to a Parquet
table. Exactly-once comes from two places: the stream's checkpoint records
which files were read (a restart does not read a file twice), and each
micro-batch writes its own ``epoch=<id>`` folder with overwrite, so a
micro-batch that is retried after a failure replaces its earlier output
instead of adding to it.

Writers should move finished files into the watched folder (or write them
under a name the glob ignores and rename), so a half-written file is never
picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.plans.listing_loads import COMBINED_MARK, EXPORT_COLUMNS, source_file_name
from kirana.sources.delimited import named_values, parse_lines, tag_lines

KEY_COLUMNS = ["file_name", "line_no", "source_file"]


def _append_batch(root: str, table: str, sep: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        export = parse_lines(tag_lines(batch, root, exclude=COMBINED_MARK), sep)
        rows = named_values(export)
        out = rows.select("file_name", "line_no",
                          source_file_name(F.col("file_name")).alias("source_file"),
                          *export.names)
        out.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")
    return handle


def start_folder_stream(spark: SparkSession, watch_dir: str, table: str,
                        checkpoint: str, sep: str = "\t",
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``watch_dir`` into the Parquet ``table``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps watching.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(watch_dir).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"), "value")
    writer = (lines.writeStream
              .foreachBatch(_append_batch(watch_dir, table, sep))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stacked(spark: SparkSession, table: str) -> DataFrame:
    """The rows appended so far, stacked by column name across micro-batches."""
    df = spark.read.option("mergeSchema", "true").parquet(table).drop("epoch")
    names = [c for c in df.columns if c not in KEY_COLUMNS]
    known = [c for c in EXPORT_COLUMNS if c in names]
    return df.select(*KEY_COLUMNS, *known, *[c for c in names if c not in EXPORT_COLUMNS])
