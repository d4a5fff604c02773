"""Repetition counts follow the Poisson distribution and the weights."""

import math

import pytest
from pyspark.sql import functions as F

from kirana.llm.mixing import distribution, mixed_to_weights

SCHEMA = "doc_id long, text string, source string, copy string, key long"


@pytest.mark.parametrize("rate", [0.3, 1.0, 7.5, 900.0])
def test_distribution(rate):
    below = distribution(rate)
    assert below[0] == pytest.approx(math.exp(-rate))
    assert below[1] == pytest.approx(math.exp(-rate) * (1 + rate))
    assert below == sorted(below) and below[-1] == pytest.approx(1)
    mean = sum(1 - b for b in below)
    assert mean == pytest.approx(rate, rel=1e-6)


def test_shares_and_order(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small", "c", i) for i in range(20_000)]
    mix = mixed_to_weights(spark.createDataFrame(rows, SCHEMA), F.lit(1), epochs=2.0, seed=4).cache()
    n = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    assert sum(n.values()) == pytest.approx(40_000, rel=0.03)
    assert n["big"] == pytest.approx(n["small"], rel=0.05)
    ids = [r.doc_id for r in mix.collect()]
    assert 0.45 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.55
    assert mix.columns == ["doc_id", "text", "source", "key", "copy"]
    assert mix.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "", "a", "x", 1), (3, "z" * 100_000, "b", "", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    copies = mixed_to_weights(df, F.lit(1.0), epochs=50.0).groupBy("source").count().collect()
    assert {r.source for r in copies} == {None, "a", "b"}
    assert mixed_to_weights(df, F.when(F.col("source") == "a", 5)).where("source is null or source != 'a'").isEmpty()
    assert mixed_to_weights(df, F.lit(-1)).isEmpty()
    assert mixed_to_weights(df.limit(0)).isEmpty()
