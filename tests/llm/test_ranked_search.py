"""Ranked documents against scoring every document in SQL."""

import random

import duckdb
import pyarrow as pa
import pytest

from kirana.llm import ranked_search
from kirana.llm.ranked_search import SEARCH_REPORT_SQL, ranked


def tables(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(items, "item_id long, text string"))


def expected(docs, items):
    con = duckdb.connect()
    con.register("documents", pa.table({"doc_id": pa.array([x[0] for x in docs], pa.int64()),
                                        "text": pa.array([x[1] for x in docs], pa.string())}))
    con.register("benchmark", pa.table({"item_id": pa.array([x[0] for x in items], pa.int64()),
                                        "text": pa.array([x[1] for x in items], pa.string())}))
    return sorted(con.execute(SEARCH_REPORT_SQL).fetchall())


@pytest.mark.parametrize("postings", [50, 10_000])
def test_same_as_scoring_all(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(500)] + ["The", "the", "É", "é"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60))), "x") for i in range(300)]
    docs += [(300 + i, docs[i % 7][1], "x") for i in range(60)]  # equal scores
    docs += [(400, None, "x"), (401, "", "x"), (402, "-- ??", "x"), (403, "the " * 50_000, "x")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(25)]
    items += [(30, None), (31, "!"), (32, "neverseen"), (33, "the,THE.the")]
    want = expected(docs, items)
    assert len({x[0] for x in want}) > 20
    assert sorted(map(tuple, ranked(*tables(spark, docs, items)).collect())) == want


def test_odd_rows(spark):
    docs = [(1, "red fox", ""), (1, "red fox", ""), (None, "red fox", ""), (2, "blue", "")]
    rows = ranked(*tables(spark, docs, [(7, "fox"), (7, "fox"), (None, "blue")]), k=3).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in rows) == [
        (0, 1, 2), (7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1), (7, 3, 0), (7, 3, 0)]
    assert ranked(*tables(spark, [], [(7, "fox")])).collect() == []
    assert ranked(*tables(spark, docs, [])).collect() == []


def test_blocks_of_search_texts(spark, monkeypatch):
    docs = [(i, f"a{i} b{i % 3}", "") for i in range(30)]
    items = [(i, f"a{i} b{i % 3}") for i in range(6)]
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 250)
    assert sorted(map(tuple, ranked(*tables(spark, docs, items)).collect())) == expected(docs, items)
