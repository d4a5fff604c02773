"""Groups of near copies against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from kirana.llm.near_copies import Shingles, near_copy_groups, samples


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    other = words[:]
    for at in range(0, 400, 40):
        other[at] = "new"
    found = Shingles(pa.array([" ".join(words), " ".join(other)]))
    drawn = samples(found.text, found.names, found.weights(np.ones(2**16)), 2000)
    a, b = shingles(" ".join(words)), shingles(" ".join(other))
    assert abs(np.mean(drawn[0] == drawn[1]) - len(a & b) / len(a | b)) < 0.04


def test_families(spark):
    rng = random.Random(4)
    rows, family = [], {}
    for k in range(12):
        base = [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(rng.randint(80, 300))]
        for _ in range(rng.choice([1, 2, 5, 40])):
            text = base[:]
            if rng.random() < 0.8:
                text[rng.randrange(len(text))] = f"edit{rng.random()}"
            rows.append((len(rows), " ".join(text)))
            family[len(rows) - 1] = k
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, group_id long")
    got = {r.doc_id: r.group_id for r in near_copy_groups(df).collect()}
    want = {i: min(j for j in family if family[j] == family[i]) for i in family}
    assert got == want


def test_close_pairs_in_a_loose_family(spark):
    """1,500 documents that share a template, about 0.7 similar to each other,
    and 100 pairs among them that are near copies. All pairs are compared."""
    rng = random.Random(8)
    template = [f"t{k}" for k in range(900)]

    def changed(words, times):
        out = words[:]
        for at in rng.sample(range(len(out) // 5), times):
            out[5 * at] = f"own{rng.random()}"
        return out

    texts = [changed(template, 16) for _ in range(1400)]
    texts += [changed(texts[k], 14) for k in range(100)]
    sets = [shingles(" ".join(t)) for t in texts]
    times = Counter(x for own in sets for x in own)
    column = {x: k for k, x in enumerate(x for x, n in times.items() if n > 1)}
    held = np.zeros((1500, len(column)), np.float32)
    for row, own in zip(held, sets):
        row[[column[x] for x in own if x in column]] = 1
    common, size = held @ held.T, np.array([len(own) for own in sets])
    similar = common / (size[:, None] + size - common)
    close = np.argwhere(np.triu(similar, 1) >= 0.8)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_copy_groups(df).collect()}
    found = np.mean([group[i] == group[j] for i, j in close])
    assert 0.65 < similar.mean() < 0.75 and len(close) >= 90 and found >= 0.9


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " "), (4, "hi"), (5, "hi\n"), (6, "hi"), (None, "hi"), (7, "a b c d e"), (7, "a b c d e"),
            (9, "word " * 50_000), (10, "word " * 50_001)]
    got = sorted((r.doc_id, r.group_id) for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (6, 4), (7, 7), (7, 7), (9, 9), (10, 9)]
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
