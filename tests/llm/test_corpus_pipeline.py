"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import random

from corpus_pipeline import STAGES, keep_one_of_each_group, run


def test_missing_and_repeated_ids(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "two texts"), (None, "two texts"),
            (None, "no id"), (None, "no id"), (None, "no id either"), (4, None), (None, None), (5, "first text of five"), (5, "second text of five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, keep_one_of_each_group(spark, docs, "").collect()), key=str)
    assert got == sorted([(1, "one text"), (3, "two texts"), (None, "no id"), (None, "no id either"), (4, None),
                          (5, "first text of five"), (5, "second text of five")], key=str)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int, leaks string, document string, copy int"


def pipeline_of(spark, folder, rows):
    own = ("own kept", -1, "own leaks", "own document", -2)
    spark.createDataFrame([(*r, "en", "web", len(r[1] or ""), *own) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "a benchmark question that nobody should train on, ever")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(folder))
    return docs.collect(), run(spark, str(folder)).collect()


def test_whole_pipeline_keeps_clean_rows_and_their_columns(spark, tmp_path):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "sen") for b in ("da", "fe", "gi", "po", "tum", "ver")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(texts[:30])]
    rows += [(3, texts[30]), (None, texts[31]), (None, texts[32]), (60, texts[5]), (61, None), (62, "")]
    rows += [(63, texts[33] + " a benchmark question that nobody should train on, ever"),
             (64, texts[34] + " password = hunter2Xk9qLz77")]  # made up for this test
    got, mixed = pipeline_of(spark, tmp_path, rows)
    kept = {(r.doc_id, r.text) for r in got}
    assert kept == {(i, x) for i, x in rows if x and i not in (60, 63, 64)} | {(64, texts[34] + " [secret]")}
    assert len(got) == len(kept) and {(r.doc_id, r.text) for r in mixed} <= kept
    assert {(r.kept, r.n_words, r.leaks, r.document) for r in got + mixed} == {("own kept", -1, "own leaks", "own document")}


def test_pipeline_of_nothing(spark, tmp_path):
    assert pipeline_of(spark, tmp_path, []) == ([], [])
