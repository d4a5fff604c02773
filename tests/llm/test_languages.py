"""Sums over all cuts against recursion, and accuracy on held-out texts."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kirana.llm.languages import Cuts, Vocabulary, fold, with_languages
from kirana.llm.words import Words


def test_word_probability_sums_all_cuts():
    vocabulary = Vocabulary([b" a", b"ab", b"b", b"ba", b" ab", b"aba", b"bb"])
    rng = np.random.default_rng(1)
    chances = rng.random((len(vocabulary), 2)) / 50
    pieces = sorted({b" a", b"ab", b"b", b"ba", b" ab", b"aba", b"bb", *(bytes([b]) for b in range(256))})
    words = [b"a", b"ababba", b"xaby", b"bbbb", b"abba"]

    def total(word, k):
        return 1.0 if not word else sum(
            chances[pieces.index(word[:n]), k] * total(word[n:], k)
            for n in range(1, len(word) + 1) if word[:n] in pieces)

    found = Words(pa.array(["a ababba", "xaby bbbb abba"]))
    cuts = Cuts(found, vocabulary)
    scores = cuts.word_scores(chances)[cuts.word]
    for word, got in zip(words, scores):
        for k in range(2):
            assert math.isclose(got[k], math.log(total(b" " + word, k)), rel_tol=1e-9)
    # the pieces expected in a word, weighted by length, add up to the word
    times = np.ones((cuts.word.max() + 1, 2))
    expected = cuts.expected(chances, times, len(vocabulary))
    assert np.allclose(expected.T @ np.array([len(x) for x in pieces]), sum(len(w) + 1 for w in words))


def test_long_words_have_finite_scores():
    vocabulary = Vocabulary([b"a"])
    found = Words(pa.array(["a" * 5000, None, ""]))
    cuts = Cuts(found, vocabulary)
    score = cuts.word_scores(np.full((len(vocabulary), 1), 1e-3))
    assert math.isclose(score[0, 0], 5001 * math.log(1e-3), rel_tol=1e-9)


def test_held_out_texts(spark):
    rng = random.Random(5)
    makers = {"en": ["the", "ing", "house", "er", "tion"], "fr": ["le", "eau", "maison", "tre", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(makers[lang], k=2)) for _ in range(12)), lang)
            for i in range(200) for lang in [("en", "fr")[i % 2]]]
    odd = [(1000, None, "en"), (1001, "12 34 ! ½ ² Ⅷ", "fr"), (1002, "", None), (1003, rows[0][1], None)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in with_languages(df, fold(4) != 2, model=public_model()).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    nothing = with_languages(df, F.lit(False), model=public_model()).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def public_model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
