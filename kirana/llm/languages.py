"""Tell the language of texts from the pieces that their words can be cut
into.

The pieces are those of a public tokenizer's vocabulary. Each language has
its own probability for each piece, learnt from marked texts. A word's
probability in a language is the sum over all ways to cut it into pieces,
and the most probable language of all of a text's words wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.words import _BYTE_NAMES, Spans, Words, slices
from kirana.sources.tables import read_table

#: Longer words are read in parts, each with a probability of its own.
PART = 40
UNKNOWN = "und"


class Vocabulary:
    """Pieces as byte strings, found by hash. A leading space marks the
    beginning of a word; every single byte is a piece, so any word can be cut."""

    def __init__(self, pieces: list[bytes]):
        pieces = sorted({*pieces, *(bytes([b]) for b in range(256))})
        self.longest = max(map(len, pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(x) for x in pieces])
        hashes = Spans(_BYTE_NAMES[data]).name(np.r_[0, ends[:-1]], ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.met = np.zeros(2**20, bool)
        self.met[hashes >> np.uint64(44)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are."""
        maybe = np.flatnonzero(self.met[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self) - 1)
        same = self.hashes[place] == hashes[maybe]
        return maybe[same], self.order[place[same]]


class Cuts:
    """All ways to cut the distinct words of a column into pieces."""

    def __init__(self, words: Words, vocabulary: Vocabulary):
        _, first, self.word = np.unique(words.hashes, return_index=True, return_inverse=True)
        size = words.ends[first] - words.starts[first] + 1
        begin = np.cumsum(size) - size
        source = np.repeat(words.starts[first] - 1 - begin, size) + np.arange(size.sum())
        data = words.data[source]
        data[begin] = ord(" ")
        parts = -(-size // PART)
        self.of_word = np.repeat(np.arange(len(size)), parts)
        start = begin[self.of_word] + PART * (np.arange(len(self.of_word)) - np.repeat(np.cumsum(parts) - parts, parts))
        end = np.r_[start[1:], len(data)]
        part = np.repeat(np.arange(len(start)), end - start)
        left = end[part] - np.arange(len(data))
        spans, found = Spans(_BYTE_NAMES[data]), []
        for length in range(1, min(vocabulary.longest, PART) + 1):
            at = np.flatnonzero(left >= length)
            hit, piece = vocabulary.find(spans.name(at, at + length))
            found.append((at[hit], at[hit] + length, piece))
        a, b, piece = (np.concatenate(x) for x in zip(*found))
        # a part of n bytes has n + 1 places, from its own first to its last
        owner = part[a]
        self.first, self.last = start + np.arange(len(start)), end + np.arange(len(start))
        self.a, self.b, self.piece, self.depth = a + owner, b + owner, piece, b - start[owner]
        self.places = len(data) + len(start)

    def sums(self, chances: np.ndarray, back: bool = False) -> np.ndarray:
        """For each place, the summed probability of all cuts from the part's
        beginning up to it, or with ``back`` from it to the part's end.
        ``chances`` has a row per piece and a column per language."""
        total = np.zeros((self.places, chances.shape[1]))
        total[self.last if back else self.first] = 1
        into, out = (self.a, self.b) if back else (self.b, self.a)
        depth = (self.depth - (self.b - self.a)) if back else self.depth
        order = np.lexsort((into, depth))
        into, out, piece, depth = into[order], out[order], self.piece[order], depth[order]
        edges = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1], True]) if len(depth) else []
        steps = list(zip(edges, edges[1:]))
        for i, j in reversed(steps) if back else steps:
            new = np.flatnonzero(np.r_[True, into[i + 1:j] != into[i:j - 1]])
            total[into[i:j][new]] = np.add.reduceat(total[out[i:j]] * chances[piece[i:j]], new, axis=0)
        return total

    def word_scores(self, chances: np.ndarray) -> np.ndarray:
        """Natural logarithms of the distinct words' probabilities."""
        parts = np.log(np.maximum(self.sums(chances)[self.last], 1e-300))
        new = np.flatnonzero(np.r_[True, self.of_word[1:] != self.of_word[:-1]])
        return np.add.reduceat(parts, new, axis=0)

    def expected(self, chances: np.ndarray, times: np.ndarray, pieces: int) -> np.ndarray:
        """How often each piece is expected in words that occur ``times``
        (a row per distinct word, a column per language)."""
        ahead, behind = self.sums(chances), self.sums(chances, back=True)
        weight = times[self.of_word] / np.maximum(ahead[self.last], 1e-300)
        part = np.searchsorted(self.last, self.b)
        share = ahead[self.a] * chances[self.piece] * behind[self.b] * weight[part]
        return np.stack([np.bincount(self.piece, share[:, k], pieces) for k in range(share.shape[1])], axis=1)


def public_pieces(model: str | None = None) -> list[bytes]:
    """The pieces of a sentencepiece model file; by default of the general
    one in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    return [known.id_to_piece(i).replace("▁", " ").encode() for i in range(known.get_piece_size())
            if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]


def learn_languages(marked: DataFrame, vocabulary: Vocabulary, sample: int = 1000,
                    rounds: int = 2) -> tuple[list[str], np.ndarray]:
    """The languages of marked texts and each one's probability of each piece.

    Learns from about ``sample`` texts of each language, drawn by hash, by
    expectation maximisation: each round counts the pieces expected under
    the probabilities so far.
    """
    counts = {lang: n for lang, n in marked.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return [], np.empty((len(vocabulary), 0))
    rates = F.create_map(*[F.lit(x) for name in names for x in (name, sample / counts[name])])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = marked.where(draw < F.element_at(rates, F.col("lang"))).select("lang", "text")
    chances = np.full((len(vocabulary), len(names)), 1 / len(vocabulary))
    for _ in range(rounds):
        def counted(batches: Iterator[pa.RecordBatch], chances: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            total = np.zeros(chances.shape)
            for batch in slices(batches):
                words = Words(batch.column("text"))
                if len(words):
                    cuts = Cuts(words, vocabulary)
                    lang = np.array([names.index(x) for x in batch.column("lang").to_pylist()])[words.texts()]
                    times = np.bincount(cuts.word * len(names) + lang, minlength=(cuts.word.max() + 1) * len(names))
                    total += cuts.expected(chances, times.reshape(-1, len(names)), len(vocabulary))
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": piece, "lang": lang, "n": total[piece, lang]})

        found = drawn.mapInArrow(counted, "piece long, lang long, n double").groupBy("piece", "lang").agg(
            F.sum("n").alias("n")).toPandas()
        chances = np.full(chances.shape, 0.01)
        chances[found["piece"], found["lang"]] += found["n"]
        chances /= chances.sum(axis=0)
    return names, chances


def with_languages(docs: DataFrame, learn: Column, model: str | None = None, sample: int = 1000) -> DataFrame:
    """Predict the language of each text.

    Takes doc_id, text and lang. Learns from the rows that fulfil ``learn``
    and have a text and a lang; predictions use the text alone. Returns
    doc_id, lang_pred and score, the probability of that language against
    the others. A text without letters, or any text if there is nothing to
    learn from, is "und" with a score of 0. Other columns are ignored.
    """
    vocabulary = Vocabulary(public_pieces(model))
    marked = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    names, chances = learn_languages(marked.select(F.col("lang").cast("string"), "text"), vocabulary, sample)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            said = np.array([bool(names) and any(map(str.isalpha, t.as_py() or "")) for t in texts])
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if said.any():
                words = Words(texts)
                cuts = Cuts(words, vocabulary)
                each = cuts.word_scores(chances)[cuts.word]
                total = np.stack([np.bincount(words.texts(), each[:, k], len(texts)) for k in range(len(names))], axis=1)
                best = np.argmax(total, axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, said)], pa.string()),
                pa.array(np.where(said, score, 0.0))], ["doc_id", "lang_pred", "score"])

    fields = [docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.select("doc_id", "text").mapInArrow(predicted, T.StructType(fields))


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return with_languages(docs, fold(4) != 2).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
