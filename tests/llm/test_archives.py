"""Archives are written, read back and compared with what went in."""

import hashlib
import uuid

from kirana.llm.archives import read_archive, resolved_headers, write_archive
from kirana.session import work_dir


def test_round_trip(spark):
    long, other = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60, "x" * 1000
    pages = [(1, "http://a.example/", long), (2, None, long), (7, "http://b.example/\r\nX: y", long), (3, "u", other),
             (4, "u", other), (5, "u", "short"), (6, "u", "short"), (8, "u", None), (9, "u", ""), (10, "u", "ends\r\n\r\n"),
             (None, "u", other), (-5, "u", "\r\n")]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    path = work_dir(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(df.repartition(3), path)
    records = read_archive(spark, path).collect()
    assert len(records) == len(pages)
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in records:
        original = {long.encode(): 7, other.encode(): 4}.get(html[r.page_id], r.page_id)
        assert r.record_type == ("response" if original == r.page_id else "revisit")
        assert (r.payload and bytes(r.payload)) == (html[r.page_id] if original == r.page_id else None) or not r.payload
    for r in resolved_headers(read_archive(spark, path)).collect():
        assert r.payload_bytes == len(html[r.page_id])
        assert r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest()
        assert r.refers_to == (None if r.record_type == "response" else {long.encode(): 7, other.encode(): 4}[html[r.page_id]])


def test_no_pages(spark):
    path = work_dir(spark, "archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archive(spark, path).count() == 0
