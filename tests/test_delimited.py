"""Delimited loading against Python's csv module; all files are made up."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kirana.sources.delimited import csv_records, load_delimited, parse_lines, read_fields


def with_csv_module(text, sep):
    """(line number, fields) of each record, blank lines left out."""
    csv.field_size_limit(10**9)
    reader, rows, last = csv.reader(io.StringIO(text, newline=""), delimiter=sep), [], 0
    for record in reader:
        start, last = last + 1, reader.line_num
        if record:
            rows.append((start, record))
    return rows


@given(st.text(alphabet='a",\n ', max_size=40))
def test_fields_match_csv_module(text):
    line = text.replace("\n", "") if '"' not in text else text
    want = next(csv.reader(io.StringIO(line + "\n", newline="")), [])
    fields, inside = read_fields(line, ",", '"')
    if not inside and "\n" not in line and line:
        assert fields == want


CASES = {
    "stray quotes": 'id,title,size\n1,frame 12" wide,a\n2,plain,b\n3,9" and 10",c\n4,"quoted ""x""",d\n5,a"b"c,e\n6,"x"y"z,f\n',
    "long field": 'id,title\n1,"' + "long text, " * 10_000 + '"\n2,' + '"' + '""' * 20_000 + '"\n3,end\n',
    "windows": 'id,title\r\n1,NA\r\n\r\n2,"two\r\nlines"\r\n3,"q"\r\n',
    "open to the end": 'id,title\n1,a\n2,"never closed\n3,b\n4,c',
    "many lines": "id,title\n" + "".join(f'{i},"text\n\n{i}"" , "\n{i},5" x\n' for i in range(300)),
}


@pytest.mark.parametrize("split", [None, 97])
@pytest.mark.parametrize("name", CASES)
def test_files_match_csv_module(spark, tmp_path, name, split):
    if name == "long field" and split:
        split = 9_000
    (tmp_path / "a.csv").write_bytes(CASES[name].encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    if split:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df, names = load_delimited(spark, str(tmp_path), ",", tokens=["NA"])
        got = sorted((r.line_no, *(r[n] for n in names)) for r in df.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    header, *rows = with_csv_module(CASES[name], ",")
    assert names == header[1]
    assert got == [(n, *(None if v == "NA" else v for v in r)) for n, r in rows]


def test_files_that_broke_off_are_left_out(spark):
    lines = [("whole", 11, 0, 1, "id,n"), ("whole", 11, 0, 2, "x,123"), ("half", 5000, 0, 3, "id,n"), ("half", 5000, 0, 4, "y,1")]
    raw = spark.createDataFrame(lines, "file_name string, file_size long, block long, seq long, text string")
    export = parse_lines(raw.coalesce(1), ",")
    report = export.report()
    assert [r.fields for r in export.body.collect()] == [["x", "123"]]
    assert (report.files, report.rows, report.broken_files) == (1, 1, ["half"])


@pytest.mark.parametrize("blocks", [1, 40])
def test_files_with_a_quote_that_is_never_closed_are_left_out(spark, blocks):
    """Made-up files, read as one split and as many."""
    texts = {"good": ["id,n", '1,"two', 'lines"'] + ["2,x"] * 200, "open": ["id,n", '1,"never closed'] + ["2,x"] * 200}
    rows = [(name, sum(len(x) + 1 for x in lines), i * blocks // len(lines), i, line)
            for name, lines in texts.items() for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "file_name string, file_size long, block long, seq long, text string").coalesce(1)
    records, splits = csv_records(raw, ",", longest=100)
    assert {r[0] for r in splits.where("not complete").collect()} == {"open"}
    assert records.count() == 202 and {r[0] for r in records.select("file_name").collect()} == {"good"}
