"""Word scores by the formula, and tree scores that are probabilities."""

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from kirana.llm.suffix_tree import learn_tree, with_scores

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return [w.lower() for w in (text or "").encode().split()] + [None]  # of bytes, only A to Z change


def test_word_scores(spark):
    rng = random.Random(6)
    words = [f"W{rng.randrange(40)}" for _ in range(30)] + ["É", "é", "Z#", "z#"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 50)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "unseen words only"), (103, "w1\nW1\tw1"), (104, "long " * 60_000)]
    learnt = [r for r in rows if r[0] % 3 and r[0] != 102]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in with_scores(df, (F.col("doc_id") % 3 != 0) & (F.col("doc_id") != 102)).collect()}
    counts = Counter(t for _, text in learnt for t in tokens(text))
    n, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r, own = got[doc_id], tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0


def test_tree_prefers_what_it_learnt(spark):
    rng = random.Random(8)
    def text():
        return " ".join(rng.choice(["banana", "cabana", "abacus"]) for _ in range(30))
    df = spark.createDataFrame([(text(),) for _ in range(100)], "text string")
    tree = learn_tree(df)
    assert len(tree.scores) > 10  # contexts were kept
    sample = text()
    shuffled = "".join(rng.sample(sample, len(sample)))
    good, bad = tree.score(pa.array([sample, shuffled]))
    assert good > bad / 3
    # over all texts of one byte, and the empty one, chances add up to less than 1
    alone = tree.score(pa.array([""] + [chr(b) for b in range(128)]))
    assert 0 < (10**alone).sum() < 1


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", "x"), (2, None, None)], SCHEMA)
    got = {r.doc_id: r for r in with_scores(df, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0.0)
    assert math.isfinite(got[1].score)
    assert with_scores(df.limit(0), F.lit(True)).collect() == []


def test_rare_contexts_count_in_a_large_corpus(spark):
    # 300 short texts among 20 million letters: a share of 1 in 70,000
    common = spark.range(400).select(F.repeat(F.lit("abcdefghij "), 4600).alias("text"))
    tree = learn_tree(common.unionAll(spark.range(300).select(F.lit("zyzx").alias("text"))))
    met, new = tree.score(pa.array(["zyzx", "xzzy"]))
    assert met > new + 5


def test_whole_words_count(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdef", k=12)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=100)), "x") for i in range(300)]
    shuffled = " ".join("".join(rng.sample(w, 12)) for w in rows[0][1].split())
    df = spark.createDataFrame([*rows, (900, rows[0][1], "x"), (901, shuffled, "x")], SCHEMA)
    got = {r.doc_id: r.score for r in with_scores(df, F.col("doc_id") < 900).collect()}
    assert math.isclose(got[900], got[0])
    # one of 3,000 words, and a space after 12 letters, cost less than 12 letters of six kinds
    assert got[900] > -100 * (math.log10(3000) + math.log10(13) + 0.1) > got[901]
