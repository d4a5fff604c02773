"""Header-driven loading of delimited listing exports.

Export folders hold one tab-separated file per category and a comma-
separated combined file. Files disagree on column order, case and spacing
of their headers, some lack columns, and lines may be short, too long,
blank, or part of a quoted field that spans lines. Spark's CSV reader
either truncates long records or drops short ones and cannot tell the line
a record starts on, so loading reads the files as text, split by split:

1. A first pass notes for each split how many lines it has, and where a
   record is left open at its end: once for the case that the split begins
   inside a quoted field and once for the case that it doesn't.
2. These notes, one row per split, are put together file by file. That tells
   for each split which case holds and which line numbers it has.
3. A second pass cuts each split into records. Only records that cross a
   split are put together from pieces.
4. Values are mapped to columns by the file's own header (trimmed,
   lower-cased names), so reordered headers never move a value, and the
   files are stacked by column name.

A quote opens a field only where the field begins; anywhere else it is a
character like others. Lines may end in a line feed with or without a
carriage return before it.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.text import MISSING_TOKENS, normalize_name, null_if_missing
from kirana.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Notes on splits are sent to all tasks up to this number (a few MB); beyond
# it, lines are shuffled to meet their split's note.
MAX_SENT_SPLITS = 20_000
# A longer record comes from a quote that is never closed; its file is left out.
MAX_RECORD_BYTES = 16 << 20


def read_fields(text: str, sep: str, quote: str, inside: bool = False) -> tuple[list[str], bool]:
    """The fields of a text, and whether it ends inside a quoted field.
    ``inside`` tells that it begins in one."""
    fields, at = [], 0
    while True:
        parts = []
        if inside or text.startswith(quote, at):
            at += 0 if inside else len(quote)
            inside = False
            while True:
                end = text.find(quote, at)
                if end < 0:
                    return [*fields, "".join([*parts, text[at:]])], True
                parts.append(text[at:end])
                at = end + len(quote)
                if not text.startswith(quote, at):
                    break
                parts.append(quote)
                at += len(quote)
        end = text.find(sep, at)
        fields.append("".join([*parts, text[at:] if end < 0 else text[at:end]]))
        if end < 0:
            return fields, False
        at = end + len(sep)


def _path_of(root: str) -> str:
    """The path part of a folder given as a plain path or a URI."""
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(/.*)$", root)
    return (m.group(2) if m else root).rstrip("/")


def relative_name(file_path, root: str):
    """File path relative to ``root``, decoded from the URI form Spark gives."""
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    return F.regexp_extract(decoded, re.escape(_path_of(root)) + r"/(.*)$", 1)


def raw_lines(spark: SparkSession, root: str, glob: str = "*",
              exclude: str | None = None) -> DataFrame:
    """Lines of the matching files under ``root`` with their split position.

    ``glob`` matches base names and ``exclude`` drops files whose path
    contains it. Unreadable files are skipped. See ``tag_lines``.
    """
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
            .text(root))
    return tag_lines(text, root, exclude)


def tag_lines(text: DataFrame, root: str, exclude: str | None = None) -> DataFrame:
    """(file_name, file_size, block, seq, text) from a text scan (batch or
    micro-batch). ``block`` is where the line's split begins in the file and
    ``seq`` increases along the lines of a split.

    File path, size and split start come from the scan's ``_metadata``, or
    from ``_path``, ``_size`` and ``_block`` columns when a streaming query
    selected them before its sink.
    """
    if "_path" in text.columns:
        path, size, block = F.col("_path"), F.col("_size"), F.col("_block")
    else:
        path, size, block = (F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_block_start"))
    raw = text.select(relative_name(path, root).alias("file_name"), size.alias("file_size"),
                      block.alias("block"), F.monotonically_increasing_id().alias("seq"),
                      F.col("value").alias("text"))
    return raw.where(~F.col("file_name").contains(exclude)) if exclude else raw


def split_notes(raw: DataFrame, sep: str, quote: str) -> DataFrame:
    """One row per split: its lines and bytes, and for a start outside (0) and
    inside (1) a quoted field whether it ends inside one (``open``), on which
    of its lines the last record begins (``last``, -1: before it), and how many
    bytes it has of the last (``tail``) and of its longest record."""
    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes: dict = {}
        for batch in batches:
            names, sizes, blocks, lines = (batch.column(c).to_pylist() for c in (
                "file_name", "file_size", "block", "text"))
            for name, size, block, line in zip(names, sizes, blocks, lines):
                n = notes.setdefault((name, block), [size, 0, 0, False, 0, 0, 0, True, -1, 0, 0])
                length = len(line.encode()) + 1
                for k in (3, 7):
                    was_open = n[k]
                    if not was_open:
                        n[k + 1], n[k + 2] = n[1], 0
                    n[k] = read_fields(line, sep, quote, was_open)[1] if quote in line else was_open
                    n[k + 2] += length
                    n[k + 3] = max(n[k + 3], n[k + 2])
                n[1] += 1
                n[2] += length
        rows = [(*key, *n) for key, n in notes.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(names_of, r)) for r in rows], schema)

    schema = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("file_size", pa.int64()),
                        ("lines", pa.int64()), ("bytes", pa.int64()), *[(f"{what}{k}", kind) for k in "01" for what, kind in (
                            ("open", pa.bool_()), ("last", pa.int64()), ("tail", pa.int64()), ("longest", pa.int64()))]])
    names_of = schema.names
    return raw.select("file_name", "file_size", "block", "text").mapInArrow(
        noted, "file_name string, block long, file_size long, lines long, bytes long, "
               "open0 boolean, last0 long, tail0 long, longest0 long, open1 boolean, last1 long, tail1 long, longest1 long")


def placed_splits(notes: DataFrame, longest: int = MAX_RECORD_BYTES) -> DataFrame:
    """For each split (file_name, block): ``before``, the number of lines
    before it; ``begun``, the line on which a record begins that reaches into
    it (0 if none); and ``complete``, whether the file could be read to its end
    (for a compressed file this can't be told, and it counts as complete) and
    no split has or passes on more than ``longest`` bytes of one record."""
    def placed(splits: pd.DataFrame) -> pd.DataFrame:
        rows, before, begun, held = [], 0, 0, 0
        # the last line may lack its line feed, and a byte order mark isn't passed on
        complete = splits["bytes"].sum() >= splits["file_size"].iloc[0] - 3
        for s in splits.sort_values("block").itertuples():
            rows.append((s.file_name, s.block, before, begun))
            is_open, last, tail, most = ((s.open1, s.last1, s.tail1, s.longest1) if begun
                                         else (s.open0, s.last0, s.tail0, s.longest0))
            held = tail + (held if last < 0 else 0) if is_open else 0
            complete = complete and max(most, held) <= longest
            begun = 0 if not is_open else before + last + 1 if last >= 0 else begun
            before += s.lines
        return pd.DataFrame(rows, columns=["file_name", "block", "before", "begun"]).assign(complete=complete)

    return notes.groupBy("file_name").applyInPandas(
        placed, "file_name string, block long, before long, begun long, complete boolean")


def csv_records(raw: DataFrame, sep: str, quote: str = '"',
                longest: int = MAX_RECORD_BYTES) -> tuple[DataFrame, DataFrame]:
    """Cut lines into records: (file_name, line_no of the first line, fields),
    and the splits that they come from. Blank lines are skipped, and so are
    files that could only be read in part or have a record of over ``longest``
    bytes, as an unclosed quote makes it."""
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    splits = placed_splits(split_notes(raw, sep, quote), longest).checkpoint()
    usable = splits.where("complete").drop("complete")
    if splits.count() <= MAX_SENT_SPLITS:
        placed = raw.join(F.broadcast(usable), ["file_name", "block"])
    else:
        placed = (raw.join(usable, ["file_name", "block"]).repartition("file_name", "block")
                  .sortWithinPartitions("file_name", "block", "seq"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, line_no, begun, held, out = None, 0, 0, [], []

        def rows() -> pa.RecordBatch:
            got = pa.RecordBatch.from_pylist(out, pa.schema([
                ("file_name", pa.string()), ("line_no", pa.int64()), ("fields", pa.list_(pa.string())),
                ("part", pa.int64()), ("text", pa.string())]))
            out.clear()
            return got

        def piece() -> None:
            if held:
                out.append({"file_name": split[0], "line_no": begun, "part": split[1], "text": "\n".join(held)})

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("file_name", "block", "before", "begun", "text")]
            for name, block, before, reaches, line in zip(*columns):
                if split != (name, block):
                    piece()
                    split, line_no, begun, held, first = (name, block), before, reaches, [], reaches > 0
                    inside = first
                line_no += 1
                if not inside:
                    begun = line_no
                held.append(line)
                if quote in line:
                    inside = read_fields(line, sep, quote, inside)[1]
                if inside:
                    continue
                if first:  # the end of a record that an earlier split has the beginning of
                    piece()
                elif (text := "\n".join(held).removesuffix("\r")):
                    out.append({"file_name": name, "line_no": begun, "fields": read_fields(text, sep, quote)[0]})
                held, first = [], False
            yield rows()
        piece()
        yield rows()

    cut_up = placed.select("file_name", "block", "before", "begun", "text").mapInArrow(
        cut, "file_name string, line_no long, fields array<string>, part long, text string").checkpoint()
    whole = cut_up.where("part is null").select("file_name", "line_no", "fields")
    crossing = cut_up.where("part is not null").groupBy("file_name", "line_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "text"))), lambda x: x["text"]),
                     "\n").alias("text"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [read_fields(t.removesuffix("\r"), sep, quote)[0] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), batch.column("line_no"),
                                              pa.array(fields, pa.list_(pa.string()))], ["file_name", "line_no", "fields"])

    return whole.unionAll(crossing.mapInArrow(
        joined, "file_name string, line_no long, fields array<string>")), splits


@dataclass
class LoadReport:
    files: int
    rows: int
    columns: int
    dropped_records: int
    files_listed: int | None = None
    broken_files: list[str] = field(default_factory=list)

    @property
    def files_skipped(self) -> int | None:
        """Matching non-empty files that gave no lines (unreadable)."""
        return None if self.files_listed is None else self.files_listed - self.files


def listed_files(spark: SparkSession, root: str, glob: str = "*",
                 exclude: str | None = None) -> int:
    """Number of non-empty files under ``root`` matching ``glob``.

    Only the listing is read, not the contents; Spark leaves empty files out
    of scans, so they are counted neither here nor as read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root)
             .select(relative_name(F.col("path"), root).alias("file_name")))
    if exclude:
        files = files.where(~F.col("file_name").contains(exclude))
    return files.count()


@dataclass
class Export:
    """Parsed files: ``body`` has file_name, line_no, fields, header (the
    file's normalised names) and too_long for each record after the header;
    ``names`` has every header name seen, in first-seen order."""

    body: DataFrame
    names: list[str]
    splits: DataFrame

    def report(self) -> LoadReport:
        """Files read, records kept, columns, records dropped as too long, and
        files left out because they broke off or a quote was never closed (up
        to 100 names)."""
        row = self.body.agg(F.count_distinct("file_name").alias("files"),
                            F.count(F.when(~F.col("too_long"), 1)).alias("rows"),
                            F.count(F.when(F.col("too_long"), 1)).alias("dropped")).first()
        broken = self.splits.where("not complete").select("file_name").distinct().orderBy("file_name").limit(100)
        return LoadReport(int(row["files"]), int(row["rows"]), len(self.names), int(row["dropped"]),
                          broken_files=[r[0] for r in broken.collect()])


def parse_export(spark: SparkSession, root: str, sep: str, glob: str = "*.csv",
                 exclude: str | None = None, quote: str = '"') -> Export:
    """Data records of every matching file; see ``parse_lines``."""
    return parse_lines(raw_lines(spark, root, glob, exclude), sep, quote)


def parse_lines(raw: DataFrame, sep: str, quote: str = '"') -> Export:
    """Data records of lines (see ``tag_lines``) with their file's header.

    The text is read twice; all else works on the records, which are kept in
    the checkpoint folder. Only the distinct header names reach the driver.
    """
    records, splits = csv_records(raw, sep, quote)
    headers = (records.where("line_no = 1")
               .select("file_name", F.transform("fields", normalize_name).alias("header")))
    seen = (headers.select("file_name", F.posexplode("header").alias("pos", "name"))
            .groupBy("name").agg(F.min(F.struct("file_name", "pos")).alias("first"))
            .orderBy("first").collect())
    body = (records.where("line_no > 1").join(headers, "file_name")
            .withColumn("too_long", F.size("fields") > F.size("header")))
    # a blank header field names no column
    return Export(body, [r["name"] for r in seen if r["name"]], splits)


def load_delimited(spark: SparkSession, root: str, sep: str, glob: str = "*.csv",
                   exclude: str | None = None, quote: str = '"',
                   tokens: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Records of every matching file, columns named by each file's header.

    Returns the DataFrame (file_name, line_no, one text column per header
    name seen in any file) and the list of column names. Records with more
    fields than their header are left out; shorter ones are padded with
    nulls; fields equal to a missing-value token become null.
    """
    export = parse_export(spark, root, sep, glob, exclude, quote)
    return named_values(export, tokens), export.names


def named_values(export: Export, tokens: list[str] | None = None) -> DataFrame:
    """(file_name, line_no, one column per name) from parsed records.

    Records longer than their header are left out; a field equal to a
    missing-value token becomes null.
    """
    tokens = tokens if tokens is not None else MISSING_TOKENS

    def value_of(name):
        pos = F.array_position("header", F.lit(name)).cast("int")
        return null_if_missing(F.when(pos > 0, F.get("fields", pos - 1)), tokens)

    return (export.body.where(~F.col("too_long"))
            .select("file_name", "line_no", *[value_of(c).alias(c) for c in export.names]))
