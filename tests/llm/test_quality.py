"""Counts against plain Python, and verdicts on texts that the test makes up."""

import random
import re
from collections import Counter

from kirana.llm.quality import with_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng, words, n):
    return " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=n)).capitalize() + "."


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    one = ["the", "of", "and", "river", "stone", "walks", "under", "morning", "light", "slowly", "house", "green"]
    two = ["der", "und", "die", "fluß", "stein", "geht", "über", "morgen", "licht", "langsam", "haus", "grün"]
    rows = [(i, prose(rng, one if i % 2 else two, 120), "en" if i % 2 else "de") for i in range(80)]
    rows += [(100, "%$# |||| ***" * 40, "en"), (101, "12345 67 " * 60, None), (102, None, "en"), (103, "", None),
             (104, "same line here now ok\n" * 9, "en"), (105, "ten words " * 5, "en"), (106, "a\n \na\n\tb c", "xx"),
             (107, " ".join(f"QX{k}ZV#{k * 7919}" for k in range(100)), "de"), (108, prose(rng, one, 150), None)]
    df = spark.createDataFrame([(*r, "extra", "extra") for r in rows],
                               "doc_id long, text string, lang string, n_words string, more string")
    got = {r.doc_id: r for r in with_verdicts(df).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        r, want = got[doc_id], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, doc_id
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.more == "extra"
    fine = [i for i in range(80) if not got[i].base_failed]
    assert all(got[i].kept for i in fine)
    assert {got[i].nearest_lang for i in fine if i % 2} <= {"en"}
    assert not got[107].base_failed and not got[107].kept
    assert got[108].kept == (not got[108].base_failed)
    assert got[102].base_failed and not got[102].kept


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a few words that are more than ten in all so fine", None), (2, None, None)],
                               "doc_id long, text string, lang string")
    assert {r.doc_id: (r.kept, r.char_distance) for r in with_verdicts(df).collect()} == {1: (True, None), 2: (False, None)}
    assert with_verdicts(df.limit(0)).collect() == []


def test_texts_of_a_rare_language_are_kept(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "river", "stone", "walks", "under", "morning", "light", "slowly", "house", "green"]
    rare = ["ja", "on", "että", "joki", "kivi", "kävelee", "alla", "aamu", "valo", "hitaasti", "talo", "vihreä"]
    rows = [(i, prose(rng, common, 120), "en") for i in range(3000)]
    rows += [(5000 + i, prose(rng, rare, 70), "fi") for i in range(3)] + [(6000, prose(rng, rare, 70), None)]
    judged = with_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in judged if not r.kept and not r.base_failed} == {6000}
    assert {5000, 5001, 5002} <= {r.doc_id for r in judged if r.kept}
