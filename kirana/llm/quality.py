"""Quality rules for documents: a few plain counts, and how far the text's
make-up lies from that of its language.

The references are learnt from the whole corpus: for each language, how
often each class of characters and each common word occurs. A document is
compared with every language and judged by the nearest, so that a wrong or
missing language mark doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from kirana.llm.words import SPACES, Spans, Words, mixed, slices, word_counts
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

#: Character classes by first byte; bytes in none of them, which begin
#: characters beyond ASCII or control characters, make up the last class.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
           SPACES, b".,;:!?'\"()-", b"#*$%&|<>", b"+/=@[\\]^_`{}~")
SYMBOLS = 5


@dataclass(frozen=True)
class Limits:
    """A text is compared with the references if it has at least
    ``least_chars`` characters (``least_words`` words); a distance above the
    limit then rejects it. ``common`` is the share of a language's words that
    makes a word common, and of all words that makes a language count; one of
    ``enough_words`` counts whatever its share."""

    least_chars: int = 200
    least_words: int = 50
    char_distance: float = 0.2
    word_distance: float = 0.47
    common: float = 0.001
    enough_words: int = 10_000


class Makeup:
    """What the rules look at, for each text of a column."""

    def __init__(self, column: pa.Array):
        self.words = words = Words(column)
        self.classes = characters(words)
        self.n_words = np.diff(words.edges)
        self.word_chars = self.classes.sum(axis=1) - self.classes[:, CLASSES.index(SPACES)]
        self.n_symbols = self.classes[:, SYMBOLS]
        self.n_repeat_words = repeated_words(words)
        self.n_dup_lines = np.array([repeated_lines(x.as_py()) for x in column], np.int64)


def characters(words: Words) -> np.ndarray:
    """For each text, its characters of each class."""
    n, kinds = len(words.text_edges) - 1, len(CLASSES) + 1
    lead = (words.data & 0xC0) != 0x80
    texts = np.repeat(np.arange(n), np.diff(words.text_edges))
    return np.bincount(texts[lead] * kinds + _CLASS[words.data[lead]],
                       minlength=n * kinds).reshape(n, kinds)


def repeated_words(words: Words, width: int = 5) -> np.ndarray:
    """Words inside windows of ``width`` words that their text has twice or more."""
    starts = words.windows(width)
    names = Spans(words.hashes).name(starts, starts + width)
    names = mixed(names + mixed(words.texts()[starts].astype(np.uint64), 1))
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order] = np.r_[False, same] | np.r_[same, False][:len(starts)]
    begun = np.zeros(len(words) + 1, np.int64)
    begun[starts[twice] + 1] = 1
    begun = np.cumsum(begun)
    covered = begun[1:] > begun[np.maximum(np.arange(len(words)) - width + 1, 0)]
    total = np.r_[0, np.cumsum(covered)]
    return total[words.edges[1:]] - total[words.edges[:-1]]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The parts of the Jensen-Shannon divergence (base 2) of two distributions."""
    both = p + q
    with np.errstate(divide="ignore", invalid="ignore"):
        return (np.where(p > 0, p * np.log2(2 * p / both), 0)
                + np.where(q > 0, q * np.log2(2 * q / both), 0)) / 2


@dataclass(frozen=True)
class References:
    """Shares per language: of each character class, and of each common word
    (a sorted list of hashes) with all other words as last entry."""

    names: list[str]
    classes: np.ndarray
    words: np.ndarray
    shares: np.ndarray

    def distances(self, makeup: Makeup) -> tuple[np.ndarray, np.ndarray]:
        """Jensen-Shannon distances (0 to 1) of each text to each language:
        by character classes, by common words."""
        classes = makeup.classes / np.maximum(makeup.classes.sum(axis=1, keepdims=True), 1)
        by_class = divergence(classes[:, None, :], self.classes[None, :, :]).sum(axis=2)
        words, n, size = makeup.words, len(classes), len(self.words) + 1
        place = np.minimum(np.searchsorted(self.words, words.hashes), size - 2)
        place = np.where(self.words[place] == words.hashes, place, size - 1)
        met, count = np.unique(words.texts() * size + place, return_counts=True)
        text, place = met // size, met % size
        p = (count / np.maximum(makeup.n_words, 1)[text])[:, None]
        q = self.shares[:, place].T
        # what a text lacks adds half its share: all shares together are 1
        by_word = np.full((n, len(self.names)), 0.5)
        np.add.at(by_word, text, divergence(p, q) - q / 2)
        return np.sqrt(np.clip(by_class, 0, 1)), np.sqrt(np.clip(by_word, 0, 1))


def learn_references(docs: DataFrame, limits: Limits) -> References | None:
    """References for every language with a fair share of the corpus or enough
    words; none if no text has both a word and a language."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where("lang is not null")
    counts = word_counts(known, "lang").checkpoint()
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    every = sizes.agg(F.sum("total")).first()[0]
    if not every:
        return None
    sizes = sizes.where((F.col("total") >= limits.common * every) | (F.col("total") >= limits.enough_words))
    total = dict(sizes.collect())
    names = sorted(total)
    of_known = counts.join(sizes, "lang")
    common = of_known.where(F.col("n") >= limits.common * F.col("total")).select("word").distinct()
    rows = of_known.join(common, "word").select("lang", "word", "n").toPandas()
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    words = np.unique(hashes)
    shares = np.zeros((len(names), len(words) + 1))
    shares[rows["lang"].map(names.index), np.searchsorted(words, hashes)] = (
        rows["n"] / rows["lang"].map(total))
    shares[:, -1] = 1 - shares.sum(axis=1)

    def class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang = pa.array(np.repeat(np.asarray(batch.column("lang")), len(CLASSES) + 1))
            counted = characters(Words(batch.column("text")))
            yield pa.RecordBatch.from_pydict({
                "lang": lang, "class": np.tile(np.arange(len(CLASSES) + 1), len(counted)),
                "n": counted.ravel()})

    classes = np.zeros((len(names), len(CLASSES) + 1))
    by_class = known.select("lang", "text").where(F.col("lang").isin(names)).mapInArrow(
        class_counts, "lang string, class long, n long")
    for lang, kind, n in by_class.groupBy("lang", "class").agg(F.sum("n")).collect():
        classes[names.index(lang), kind] = n
    return References(names, classes / classes.sum(axis=1, keepdims=True), words, shares)


def with_verdicts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Judge each document by plain counts and by its make-up.

    Takes doc_id, text and lang; other columns are passed on unless they
    have the name of a new one. New columns: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (longs), base_failed, nearest_lang,
    char_distance, word_distance and kept. base_failed: under ten words, or
    over a fifth of them in five-word windows that the text repeats. A text
    fails on its make-up if both distances are known and one is above its
    limit; the distances are null for texts too short to compare, and for
    all texts if no language can be learnt. Texts in a language that is too
    rare to learn are judged by the plain counts alone. A null or empty text has no
    words, so it fails.
    """
    references = learn_references(docs.select("text", F.col("lang").cast("string")), limits)
    new = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                     ("base_failed", pa.bool_()), ("nearest_lang", pa.string()),
                     ("char_distance", pa.float64()), ("word_distance", pa.float64()),
                     ("kept", pa.bool_())])
    others = docs.drop(*new.names)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = Makeup(batch.column("text"))
            failed = (made.n_words < 10) | (100 * made.n_repeat_words > 20 * made.n_words)
            columns = [made.n_words, made.word_chars, made.n_symbols, made.n_dup_lines,
                       made.n_repeat_words, failed]
            if references:
                by_class, by_word = references.distances(made)
                rows = np.arange(len(failed))
                near = np.argmin(by_class + by_word, axis=1)
                by_class, by_word = by_class[rows, near], by_word[rows, near]
                short = (made.n_words < limits.least_words) | (made.classes.sum(axis=1) < limits.least_chars)
                learnt = np.isin(np.asarray(pc.fill_null(batch.column("lang").cast(pa.string()), "")), ["", *references.names])
                far = ~short & learnt & ((by_class > limits.char_distance) | (by_word > limits.word_distance))
                columns += [pa.array(np.array(references.names)[near], pa.string(), mask=short),
                            pa.array(by_class, mask=short), pa.array(by_word, mask=short),
                            ~failed & ~far]
            else:
                columns += [pa.nulls(len(failed), x) for x in (pa.string(), pa.float64(), pa.float64())]
                columns += [~failed]
            yield pa.RecordBatch.from_arrays(
                batch.columns + [x if isinstance(x, pa.Array) else pa.array(x) for x in columns],
                schema=pa.schema([*batch.schema, *new]))

    return others.mapInArrow(judged, T.StructType(
        others.schema.fields + from_arrow_schema(new).fields))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' figures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return with_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "nearest_lang", "char_distance", "word_distance")


_CLASS = np.full(256, len(CLASSES))
for _kind, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _kind
