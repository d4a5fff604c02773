"""Web archives (WARC) in which a page seen before is a short revisit record.

Archives are written and read with Spark's text source, record by record,
so they can lie in any store that Spark reaches. All records of an archive
begin with the same two lines, of which the second holds an id made for it;
that is the mark at which readers cut it, and no page can hold it by chance.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import work_dir
from kirana.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
ARCHIVE_ID = "WARC-Warcinfo-ID: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_digest string, payload binary")


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add each page's payload, its digest and ``original``: the largest
    page_id with the same payload of at least ``least_bytes`` bytes."""
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least_bytes
    originals = (pages.where(large).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    return pages.join(originals, "payload_digest", "left")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 1000,
                  written: dt.datetime | None = None) -> None:
    """Write one record per page to a new folder of compressed archive files.

    Takes page_id, url and html; other columns are ignored. Of pages with
    equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page_id becomes a response and the others revisits that refer
    to it; all other pages are responses. A null html is an empty payload.
    Rows that repeat the largest page_id are all responses; a page without
    an id is a response unless one with an id has its payload.
    """
    at = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    kept = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))

    def line(name: str, value: Column | str) -> Column:
        value = F.lit(value) if isinstance(value, str) else value.cast("string")
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit(f"{VERSION}{ARCHIVE_ID}<urn:uuid:{uuid.uuid4()}>\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        line("WARC-Date", at),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("original"), F.lit(">")))),
        line("Content-Type", "text/html"), line("Content-Length", F.octet_length(kept)), F.lit("\r\n"))
    # a record ends with two line ends, of which the writer adds the second
    record = F.concat(head.cast("binary"), kept, F.lit(b"\r\n")).cast("string")
    (with_originals(pages, least_bytes).select(record.alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, as in ``RECORDS``. Revisits have no payload."""
    mark = spark.read.text(path).where(F.col("value").startswith(ARCHIVE_ID)).first()
    if mark is None:
        return spark.createDataFrame([], RECORDS)
    records = spark.read.option("lineSep", f"{VERSION}{mark[0].rstrip()}\r\n").text(path).where("value != ''")
    head = F.substring_index("value", "\r\n\r\n", 1)

    def field(name: str, form: str = r"([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?:^|\n){name}: {form}", 1), F.lit(""))

    payload = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5,
                          field("Content-Length").cast("int"))
    return records.withColumn("head", head).select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:([^\r]*)").alias("payload_digest"),
        F.when(field("WARC-Type") == "response", payload).alias("payload"))


def resolved_headers(records: DataFrame) -> DataFrame:
    """Each record with the size of its full payload and its digest. For a
    response both are computed anew from the payload, for a revisit they are
    those of the response that it stands for (null if the archive lacks it).
    Only headers are shuffled, not payloads."""
    headers = records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(
            F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
    responses = headers.where("record_type = 'response'")
    sizes = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = headers.where("record_type = 'revisit'").drop("payload_bytes").join(
        sizes, "payload_digest", "left")
    return responses.unionByName(revisits)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archive holds."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return resolved_headers(read_archive(spark, path))
