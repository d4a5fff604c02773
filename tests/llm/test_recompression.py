"""Passage dedup against a plain search through all earlier windows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kirana.llm.recompression import without_repeats
from kirana.llm.words import Words

SCHEMA = "doc_id long, text string, kept string, n_words string"


def plain(rows, window):
    """The same by a set of all windows seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone[i:i + window] = [True] * window
            seen.add(passage)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def run(spark, rows, window):
    df = spark.createDataFrame([(i, t, "other", "columns") for i, t in rows], SCHEMA)
    return [(r.doc_id, (r.n_words, r.n_removed, r.kept)) for r in without_repeats(df, window).collect()]


def test_shared_passages_copies_and_runs(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 60))) for _ in range(12)]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) if rng.random() < 0.5
                 else rng.choice(passages) for _ in range(rng.randint(1, 8))]
        rows.append((i, "\n".join(parts)))
    rows += [(100, rows[3][1]), (101, "la " * 90), (102, "la " * 50 + "end"), (103, "one two " * 40),
             (104, None), (105, ""), (106, " \t\n"), (107, "é è " * 45)]
    assert dict(run(spark, rows, 20)) == {
        i: (n, gone, kept) for i, (n, gone, kept) in plain(rows, 20).items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ab ", max_size=60), min_size=1, max_size=6))
def test_any_texts(spark, texts):
    rows = list(enumerate(texts))
    assert dict(run(spark, rows, 6)) == plain(rows, 6)


def test_missing_and_repeated_ids(spark):
    passage = " ".join(map(str, range(25)))
    got = run(spark, [(None, passage), (None, passage), (4, passage), (4, passage), (9, passage)], 20)
    assert sorted(got, key=repr) == sorted(
        [(None, (25, 0, passage))] * 2 + [(4, (25, 0, passage))] * 2 + [(9, (25, 25, ""))], key=repr)


def test_empty_table(spark):
    assert run(spark, [], 20) == []


@pytest.mark.parametrize("window", [1, 3])
def test_short_windows(spark, window):
    rows = [(1, "a b c d a b"), (2, "x c d a y"), (3, "c")]
    assert dict(run(spark, rows, window)) == plain(rows, window)


def test_regular_words_have_hashes_of_their_own():
    """Made-up words of two letters in Thue-Morse order and the reverse."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    words = Words(pa.array([f"{one} {other} {one}"]))
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
