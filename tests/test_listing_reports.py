"""Listing reports match their reference SQL on the small and the odd tables."""

import csv

import pytest
from pyspark.sql import functions as F

from kirana.operators.quantiles import exact_quantiles
from kirana.plans import listing_reports
from kirana.plans.sql import reference_sql
from kirana.sources import tables as t

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = [
    "select_present", "select_by_type", "listings_above_price", "listings_min_rating",
    "listings_in_category", "first_rows", "last_rows", "most_frequent", "table_shape",
    "missing_total", "count_distinct_values", "count_duplicate_rows",
    "count_duplicate_keys", "listing_profile_report", "listing_clean_export",
    "listing_summary_report", "largest_totals", "listing_price_bands",
]


def test_approx_quartiles_within_rank_error(spark, small_dir):
    got = {r["column_name"]: r for r in
           listing_reports.approx_listing_quartiles(spark, small_dir).collect()}
    df = spark.read.parquet(f"{small_dir}/listings.parquet")
    for column, row in got.items():
        values = sorted(v[0] for v in df.select(F.col(column).cast("double")).collect()
                        if v[0] is not None and v[0] == v[0])
        n = len(values)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            q = row[name]
            below = sum(1 for v in values if v < q) / n
            at_or_below = sum(1 for v in values if v <= q) / n
            assert below <= p + 0.01 and at_or_below >= p - 0.01, (column, name)


def test_exact_quantiles_interpolate_and_survive_hot_values(spark):
    rows = [(float(v),) for v in [1, 2, 3, 10]] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").withColumn("y", F.lit(None).cast("double"))
    # a value held by most rows must not break the rank computation
    hot = spark.range(1000).select(F.lit(7.0).alias("x"), F.lit(1.0).alias("y"))
    got = {r["column_name"]: (r["q25"], r["q50"], r["q75"])
           for r in exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75]).collect()}
    assert got["x"] == (1.75, 2.5, 4.75)
    assert got["y"] == (None, None, None)
    got = exact_quantiles(df.unionByName(hot), ["x"], [0.5]).first()["q50"]
    assert got == 7.0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_normalize_names_matches_reference(spark, request, which):
    from kirana.plans import listing_loads
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(listing_loads.normalize_names(spark, data_dir))
    want = rows_of_duck(duck(data_dir), reference_sql("normalize_names"))
    assert_same_rows(got, want, f"normalize_names on {which}")


def test_ragged_delimited_file(spark, tmp_path):
    """Made-up export folder with ragged, quoted and excluded files."""
    from kirana.plans import listing_loads
    root = tmp_path / "exports"
    (root / "ex1").mkdir(parents=True)
    (root / "ex1" / "a b.csv.csv").write_text(
        'Product_ID\t Title \tprice\n1\t"multi\nline"\t10\n\n2\tshort\n3\tlong\t5\t\n'
        '4\t"say ""hi"""\tNA\n5\t"a\tb"\t7\n', encoding="utf-8")
    (root / "ex1" / "Combined_dataset.csv").write_text('title,product_id\nx,9\n"y,z",8\n',
                                                       encoding="utf-8")
    (root / "ex1" / "notes.txt").write_text("not data\n", encoding="utf-8")
    (root / "ex2").mkdir()
    (root / "ex2" / "b.csv").write_text("price\tproduct_id\tcolour\n3\t6\tred\n", encoding="utf-8")
    got = listing_loads.folder_listing_load(spark, str(root))
    rows = sorted(tuple(r) for r in got.collect())
    # export columns in their usual order first, unknown ones after
    assert got.columns == ["file_name", "line_no", "source_file", "product_id", "title",
                           "colour", "price"]
    assert rows == [
        ("ex1/a b.csv.csv", 2, "a b", "1", "multi\nline", None, "10"),
        ("ex1/a b.csv.csv", 5, "a b", "2", "short", None, None),
        ("ex1/a b.csv.csv", 7, "a b", "4", 'say "hi"', None, None),
        ("ex1/a b.csv.csv", 8, "a b", "5", "a\tb", None, "7"),
        ("ex2/b.csv", 2, "b", "6", None, "red", "3"),
    ]
    combined = listing_loads.combined_listing_load(spark, str(root))
    assert sorted(tuple(r) for r in combined.collect()) == [
        ("ex1/Combined_dataset.csv", 2, "9", "x"), ("ex1/Combined_dataset.csv", 3, "8", "y,z")]


def test_clean_export_writes_a_csv_that_reads_back(spark, small_dir, tmp_path):
    from kirana.sources import tables as t
    from kirana.sources.export import CSV_WRITE_OPTIONS
    cleaned, report, exported = listing_reports.export_clean_listings(
        t.listings(spark, small_dir), str(tmp_path / "out"))
    n = cleaned.count()
    assert exported.rows == n == report.rows_out
    assert report.rows_in >= report.rows_after_row_dedup >= report.rows_out
    assert exported.columns == 15 and exported.bytes_written > 0
    # a quoted "" is an empty string and an empty field is null
    back = (spark.read.options(**CSV_WRITE_OPTIONS).option("nullValue", "\u0000")
            .schema(cleaned.schema).csv(exported.path))
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_listed_and_read_files_agree_for_readable_files(spark, tmp_path):
    from kirana.sources.delimited import listed_files, parse_export
    root = tmp_path / "exports" / "ex1"
    root.mkdir(parents=True)
    (root / "a.csv").write_text("title\tprice\nx\t1\n", encoding="utf-8")
    (root / "empty.csv").write_text("", encoding="utf-8")
    report = parse_export(spark, str(tmp_path / "exports"), "\t").report()
    report.files_listed = listed_files(spark, str(tmp_path / "exports"), "*.csv")
    # an empty file has no lines to read and is not listed as data either
    assert (report.files, report.files_listed, report.files_skipped) == (1, 1, 0)


def test_raw_files_to_clean_export_by_hand(spark, tmp_path):
    """A made-up export whose cleaned rows are worked out by hand."""
    folder = tmp_path / "exports" / "ex1"
    folder.mkdir(parents=True)
    (folder / "Combined_dataset.csv").write_text(
        "Product_ID, title,initial_price,discount,final_price,rating,ratings_count,category,brand,sizes\n"
        '1,A,100,10,"₹1,090",4.0,5,tshirts,B,S\n'
        '1,A,100,10,"₹1,090",4.0,5,tshirts,B,S\n'      # a copy
        "3,C,NA,x,on request,NA,9,NA,B,M\n"              # medians, Unknown, list price for the sale price
        "5,D, 300 ,30,250,2,1,jeans,B\n"                  # a short line
        "6,E,1,1,1,1,1,jeans,B,L,too long\n", encoding="utf-8")
    got = listing_reports.clean_raw_exports(spark, str(tmp_path / "exports"), str(tmp_path / "out"))
    rows = {r.product_id: r for r in got.collect()}
    assert {k: (r.line_no, r.title, r.category, r.initial_price, r.discount, r.rating, r.ratings_count, r.sizes,
                r.final_price_clean) for k, r in rows.items()} == {
        1.0: (2, "A", "tshirts", 100.0, 10.0, 4.0, 5.0, "S", 1090.0),
        3.0: (4, "C", "Unknown", 100.0, 10.0, 4.0, 9.0, "M", 100.0),
        5.0: (5, "D", "jeans", 300.0, 30.0, 2.0, 1.0, "Unknown", 250.0)}
    assert all(1 <= r.quantity <= 5 and r.total_amount == r.final_price_clean * r.quantity for r in rows.values())
    assert (tmp_path / "out" / "csv").exists()


def test_written_csv_reads_back(spark, odd_dir, tmp_path):
    listings = t.listings(spark, odd_dir)
    cleaned, report, exported = listing_reports.export_clean_listings(listings, str(tmp_path))
    parts = sorted((tmp_path / "csv").glob("*.csv"))
    rows = []
    for part in parts:
        with part.open(encoding="utf-8", newline="") as f:
            rows += csv.DictReader(f)
    want = {str(r.row_no): r for r in cleaned.collect()}
    assert len(rows) == len(want) == exported.rows == report.rows_out
    assert report.rows_in == listings.count()
    assert report.rows_in - report.removed_as_copies - report.removed_as_repeated_keys == len(rows)
    assert exported.bytes_written == sum(p.stat().st_size for p in parts)
    assert exported.columns == len(cleaned.columns) == len(rows[0])
    for row in rows:
        r = want[row["row_no"]]
        assert row["title"] == (r.title or "") and float(row["final_price_clean"]) == r.final_price_clean
