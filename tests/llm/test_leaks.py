"""Benchmark passages hidden in made-up documents, exact and edited."""

import random
import time

import numpy as np
import pyarrow as pa

from kirana.llm.leaks import Passages, aligned, with_leaks


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alignment_is_the_edit_distance():
    rng = random.Random(2)
    for _ in range(60):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in "ab")
        want = min(distance(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
        got, _ = aligned(*(np.frombuffer(x.encode(), np.uint8) for x in (a, "#" * len(a) + b)), 30)
        assert got == want, (a, b)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_edited_passages(spark):
    rng = random.Random(9)
    items = [(i, sentence(rng, rng.randint(15, 60)).capitalize()) for i in range(30)]
    docs, want = [], {}
    for i in range(120):
        item, passage = rng.choice(items)
        edits = rng.choice([0, 0, 1, 2, len(passage) // 20, len(passage) // 5])
        letters = list(passage)
        for at in rng.sample(range(len(letters)), edits):
            letters[at] = rng.choice(["", "#", "#" + letters[at]])
        docs.append((i, f"{sentence(rng, rng.randint(0, 50))} é {''.join(letters)} {sentence(rng, 30)}"))
        want[i] = [item] if edits <= len(passage) // 20 else []
    docs += [(506, items[7][1][2:] + " and more"), (500, None), (501, ""), (502, items[3][1].upper().replace(" ", "\n")), (503, items[4][1] + " " + items[4][1]),
             (504, "x" * 300_000 + items[5][1]), (505, items[6][1][:-30])]
    want |= {500: [], 501: [], 502: [3], 503: [4, 4], 504: [5], 505: [], 506: [7]}
    benchmark = spark.createDataFrame(items + [(None, None), (40, ""), (41, "not in any of them")], "item_id long, text string")
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaks string")
    got = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in with_leaks(df, benchmark).collect()}
    assert got == want


def test_no_benchmark(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert with_leaks(df, spark.createDataFrame([], "item_id long, text string")).collect()[0].leaks == []


def fewest_edits(passage, text):
    """Edits to the most similar part of a text: a plain computation."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_same_as_comparing_everything():
    """Made-up prose and indented code, with edited passages in some texts."""
    rng = random.Random(12)
    line = lambda: " " * rng.choice([4, 8, 20]) + rng.choice(["return self.", "if x == ", "for i in range("]) + rng.choice("abcde") + ":"
    items = [(i, "\n".join(line() for _ in range(rng.randint(2, 12)))) for i in range(12)]
    items += [(i, sentence(rng, rng.randint(5, 40))) for i in range(12, 24)]
    texts = []
    for _ in range(60):
        passage = list(rng.choice(items)[1])
        for at in rng.sample(range(len(passage)), rng.randint(0, len(passage) // 14)):
            passage[at] = rng.choice(["", "#", passage[at] + "#"])
        around = (line() + "\n" + line(), sentence(rng, 8))[rng.random() < 0.5]
        texts.append(around + "".join(passage) + around)
    passages = Passages(items)
    found = passages.search(pa.array(texts))
    for text, leaks in zip(texts, found):
        plain = text.replace("\n", " ")
        want = {i for k, (i, item) in enumerate(items) if fewest_edits(item.replace("\n", " "), plain) <= passages.edits[k]}
        assert {x["item_id"] for x in leaks} == want


def test_short_items_between_words(spark):
    items = [(1, "Yes we can"), (2, "C++"), (3, "42"), (4, "..."), (5, "é"), (6, "yes WE\tcan")]
    texts = ["yes we can", "Oh yes we cannot", "no: Yes  we can", "(yes we can)", "c++ or c", "421 42", "...", "né é", "yes we", " can"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: sorted((x.item_id, x.end) for x in r.leaks) for r in with_leaks(df, benchmark).collect() if r.leaks}
    assert got == {0: [(1, 10), (6, 10)], 3: [(1, 11), (6, 11)], 4: [(2, 3)], 5: [(3, 6)], 7: [(5, 6)]}
    assert not any(r.leaks for r in with_leaks(df, benchmark, least_bytes=24).collect())


def test_repeated_code_is_searched_quickly():
    """247 KB of made-up indented code against a text of 5 KB."""
    rng = random.Random(1)
    def code(size):
        return "".join(" " * 4 * rng.randint(1, 6) + f"self.value_{rng.randint(0, 99)} = other.value_{rng.randint(0, 99)}\n" for _ in range(size // 45))
    passages = Passages([(i, code(6_000)) for i in range(41)])
    text = code(5_000)
    begun = time.process_time()
    assert passages.search(pa.array([text])) == [[]]
    assert time.process_time() - begun < 5
