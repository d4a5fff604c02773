"""Vector codes and vector search against plain computations."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.llm import vector_codes, vector_search
from kirana.llm.vector_codes import compressed, hilbert_keys
from kirana.llm.vector_search import best_matches

SCHEMA = "vec_id long, label string, embedding array<float>, score int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.4, (12, 16))
    vectors = [centres[i % 12] + rng.normal(0, 0.05, 16) for i in range(700)]
    vectors += [vectors[3]] * 300  # a crowd of equal ones
    rows = [(i, None if i % 5 == 0 else f"l{i % 3}", x.astype(np.float32).tolist(), 0) for i, x in enumerate(vectors)]
    broken = [None, [], rows[0][2][:-1] + [None], rows[0][2][:-1] + [math.nan], rows[0][2][:-1] + [-math.inf]]
    return rows, [(2000 + i, "l1", x, 0) for i, x in enumerate(broken) if x != []]


def plain_codes(rows):
    x = np.floor(np.array([r[2] for r in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = x[:16].swapaxes(0, 1).copy()
    for turn in range(7):
        gaps = ((x[:, :, None] - books) ** 2).sum(axis=3)
        codes = gaps.argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]) if turn < 6 else ():
            own = x[codes[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(gap))
            for r, code, gap in zip(rows, codes, gaps.min(axis=2).sum(axis=1))}, books


def test_codes_are_those_of_comparing_all(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_codes, "BLOCK", 16)
    good, broken = rows
    coded, books = compressed(spark.createDataFrame(good + broken, SCHEMA))
    want, want_books = plain_codes(good)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert (books == want_books).all()


def test_code_report(spark, tmp_path, rows):
    good, broken = rows
    spark.createDataFrame(good + broken, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.code_report(spark, str(tmp_path)).collect()
    want, books = plain_codes(good)
    by_label = {}
    for vec_id, label, *_ in good:
        by_label[label] = by_label.get(label, 0) + want[vec_id][1]
    assert {r.vec_id: r.label_error for r in got} == {r[0]: by_label[r[1]] for r in good}
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_codes_of_few_and_odd_vectors(spark):
    made = [(1, None, [0.5, 1.0, 0.25], 0), (1, None, [0.5, 1.0, 0.25], 0), (None, "a", [], 0)]
    coded, books = compressed(spark.createDataFrame(made, SCHEMA))
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert books.shape == (8, 3, 1)
    assert compressed(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dims, bits in ((2, 4), (3, 3), (8, 1)):
        grid = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("size", [64, 8192])
def test_matches_are_those_of_comparing_all(spark, monkeypatch, rows, size):
    monkeypatch.setattr(vector_search, "SHARD", size)
    monkeypatch.setattr(vector_search, "SEARCHED", 9)
    good, broken = rows
    x = np.floor(np.array([r[2] for r in good]) * 64).astype(np.int64)
    want = []
    for i in range(0, len(x), 20):
        best = sorted((-int(x[i] @ x[j]), j) for j in range(len(x)) if j != i)[:20]
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    got = best_matches(spark.createDataFrame(good + broken, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_matches_of_few_and_odd_vectors(spark):
    made = [(0, None, [1.0, -1.0], 0), (0, None, [1.0, -1.0], 0), (3, None, [-1.0], 0), (None, None, [], 0), (5, None, None, 0)]
    got = best_matches(spark.createDataFrame(made, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r.query_id, r.rank, -1 if r.vec_id is None else r.vec_id, r.score) for r in got) == [
        (0, 1, 0, 8192), (0, 1, 0, 8192), (0, 2, -1, 0), (0, 2, -1, 0), (0, 3, 3, -4096), (0, 3, 3, -4096)]
    assert best_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
