"""Score texts with a language model learnt from the corpus: a probabilistic
suffix tree over bytes.

A state of the tree is a context of up to ``DEPTH`` symbols. A longer context
is kept if what follows it differs enough from what follows its own ending to
pay for a state, however small its share of the corpus. Each symbol of a text
is then predicted from the longest kept context before it. Within words,
contexts have no greatest length: every word of the corpus is also predicted
as a whole, from how often it was met, and the tree spells the new ones. So
the model grows with the corpus. Next to this score stands that of single
words with add-one smoothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.languages import fold
from kirana.llm.words import LOWER, Words, _added, slices, text_bytes, word_counts
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

DEPTH = 4
#: The end of a text, the most common bytes, and one symbol for all others.
ALPHABET = 40
#: Words from this share of all are looked up in memory, at most 1/share of
#: them; all others are looked up by a join.
COMMON_WORD = 1e-6
#: Bits that a longer context has to save over the corpus, and how often it
#: has to occur for that.
LEAST_GAIN, LEAST_SEEN = 80.0, 16
#: Contexts weighed at a time.
WEIGHED = 50_000
#: How many observations the shorter context's prediction counts for.
PRIOR = 4.0


@dataclass(frozen=True)
class Alphabet:
    """The symbol of each byte, and the logarithm (base 10) of the byte's
    share among those with its symbol."""

    symbol: np.ndarray
    share: np.ndarray

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts as symbols, each followed by the end symbol, the number
        of the text that each belongs to, and the context before each."""
        data, edges = text_bytes(column)
        texts = np.arange(len(column))
        owner = np.repeat(texts, np.diff(edges))
        # ends before a text stand for the contexts that it lacks
        out = np.zeros(len(data) + (DEPTH + 1) * len(column) + DEPTH, np.int32)
        place = np.arange(len(data)) + (DEPTH + 1) * owner + DEPTH
        out[place] = self.symbol[data]
        ends = edges[1:] + (DEPTH + 1) * texts + DEPTH
        place, owner = np.r_[place, ends], np.r_[owner, texts]
        context = np.zeros(len(place), np.int32)
        for back in range(DEPTH, 0, -1):
            context = context * ALPHABET + out[place - back]
        return out[place], owner, context


def learn_alphabet(texts: DataFrame) -> Alphabet:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in slices(batches):
            total += np.bincount(LOWER[text_bytes(batch.column("text"))[0]], minlength=256)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "n": total})

    found = texts.mapInArrow(counted, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect()
    count = np.ones(256)
    for byte, n in found:
        count[byte] += n
    symbol = np.full(256, ALPHABET - 1, np.int32)
    symbol[np.argsort(-count, kind="stable")[:ALPHABET - 2]] = np.arange(1, ALPHABET - 1)
    share = np.log10(count / np.bincount(symbol, count, ALPHABET)[symbol])
    return Alphabet(symbol[LOWER], share[LOWER])


@dataclass(frozen=True)
class SuffixTree:
    """``state`` has the longest kept context for each full one, ``scores``
    the logarithm (base 10) of each next symbol's probability in a state."""

    alphabet: Alphabet
    state: np.ndarray
    scores: np.ndarray

    def steps(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm (base 10) of the probability of each byte of all
        texts and then of each text's end, and the text that each belongs to."""
        symbols, owner, context = self.alphabet.read(column)
        each = self.scores[self.state[context], symbols].astype(np.float64)
        bytes_in = text_bytes(column)[0]
        each[:len(bytes_in)] += self.alphabet.share[bytes_in]
        return each, owner

    def score(self, column: pa.Array) -> np.ndarray:
        """The logarithm (base 10) of each text's probability."""
        each, owner = self.steps(column)
        return np.bincount(owner, each, len(column))


def learn_tree(texts: DataFrame) -> SuffixTree:
    """Learn the tree from all of a table's texts."""
    alphabet = learn_alphabet(texts)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            symbols, _, context = alphabet.read(batch.column("text"))
            held = _added(held, np.unique(context.astype(np.int64) * ALPHABET + symbols, return_counts=True))
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], ["gram", "n"])

    grams = texts.mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    state = np.zeros(ALPHABET**DEPTH, np.int32)
    rows = np.full((1, ALPHABET), 1 / ALPHABET, np.float32)
    for depth in range(DEPTH + 1):
        size = ALPHABET**depth
        of_depth = grams.groupBy((F.col("gram") % (size * ALPHABET)).alias("gram")).agg(F.sum("n").alias("n"))
        seen = F.sum("n").over(Window.partitionBy(F.floor(F.col("gram") / ALPHABET)))
        found = of_depth.withColumn("seen", seen).where(F.col("seen") >= (LEAST_SEEN if depth else 0)).select(
            "gram", "n").toPandas()
        contexts, place = np.unique(found["gram"].to_numpy(np.int64) // ALPHABET, return_inverse=True)
        symbols, times = found["gram"].to_numpy(np.int64) % ALPHABET, found["n"].to_numpy(np.float64)
        if depth == 0:
            count = np.bincount(symbols, times, ALPHABET)
            rows[0] = (count + 1) / (count.sum() + ALPHABET)
            continue
        spread = state.reshape(-1, size)
        shorter, order = spread[0].copy(), np.argsort(place, kind="stable")
        place, symbols, times = place[order], symbols[order], times[order]
        kept = [rows]
        for start in range(0, len(contexts), WEIGHED):
            some = contexts[start:start + WEIGHED]
            a, b = np.searchsorted(place, [start, start + len(some)])
            count = np.bincount((place[a:b] - start) * ALPHABET + symbols[a:b], times[a:b],
                                len(some) * ALPHABET).reshape(-1, ALPHABET)
            before, n = rows[shorter[some]], count.sum(axis=1)
            chances = (count + PRIOR * before) / (n + PRIOR)[:, None]
            pays = n * np.sum(chances * np.log2(chances / before), axis=1) >= LEAST_GAIN
            spread[:, some[pays]] = sum(map(len, kept)) + np.arange(pays.sum())
            kept.append(chances[pays].astype(np.float32))
        rows = np.concatenate(kept)
    return SuffixTree(alphabet, state, np.log10(rows))


def with_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score each text by the suffix tree and by single words.

    Takes doc_id and text. Learns from the rows that fulfil ``learn``. A
    text's tokens are its words and one end; A to Z are read as a to z.
    Returns doc_id, n_tokens, n_known (tokens met in learning), train_tokens,
    base_score (add-one smoothed words) and score (the tree with whole words),
    both sums of logarithms to the base 10. A null text is an empty one. Documents that
    share an id are scored as one: their figures add up. Other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", learn.alias("learn"))
    texts = docs.where("learn").select(F.lit("").alias("corpus"), "text")
    tree = learn_tree(texts.select("text"))
    counts = word_counts(texts, "corpus", lower=True).select("word", "n").checkpoint()
    ends = texts.count()
    n, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, kinds = n + ends, kinds + (ends > 0)
    floor = float(np.log10(n + kinds + 1))
    common = counts.where(F.col("n") >= COMMON_WORD * n).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, gains = np.r_[hashes[order], np.uint64(2**64 - 1)], np.r_[np.log10(common["n"].to_numpy()[order] + 1.0), 0.0]
    end_gain = float(np.log10(ends + 1))
    # how often a new word is to be expected follows from the number of different ones
    met_words, new = np.r_[common["n"].to_numpy(np.float64)[order], 0.0], float(max(kinds, 1))
    whole = float(np.log10(n + new))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text, and one for each of its words that isn't common."""
        for batch in slices(batches):
            column = batch.column("text")
            words, size = Words(column, lower=True), len(column)
            texts = words.texts()
            place = np.searchsorted(hashes[:-1], words.hashes)
            common = hashes[place] == words.hashes
            base = np.bincount(texts[common], gains[place[common]], size) + end_gain
            tokens = np.diff(words.edges) + 1
            known = np.bincount(texts[common], minlength=size) + (ends > 0)
            each, owner = tree.steps(column)
            sums = np.r_[0.0, np.cumsum(each)]
            spelled = sums[words.ends] - sums[words.starts]
            of_words = np.log10(met_words[place[common]] + new * 10**spelled[common]) - spelled[common]
            score = (np.bincount(owner, each, size) + np.bincount(texts[common], of_words, size)
                     - whole * np.bincount(texts, minlength=size))
            rare, rare_texts = words.hashes[~common], texts[~common]
            rows, zeros = np.r_[np.arange(size), rare_texts], np.zeros(len(rare))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows)),
                pa.array(np.r_[np.arange(size, dtype=np.uint64), rare].view(np.int64)),
                pa.array(np.r_[np.zeros(size), zeros + 1].astype(np.int32)),
                pa.array(np.r_[tokens, zeros].astype(np.int32)), pa.array(np.r_[known, zeros].astype(np.int32)),
                pa.array(np.r_[base - tokens * floor, zeros]), pa.array(np.r_[score, spelled[~common]])],
                ["doc_id", "word", "times", "tokens", "known", "base", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {id_type}, word long, times int, tokens int, known int, base double, score double")
    rare = counts.where(F.col("n") < COMMON_WORD * n)
    met = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    return parts.join(rare, "word", "left").groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum(F.col("known") + met).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + met * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base_score"),
        F.sum(F.when(F.col("times") == 0, F.col("score")).when(F.col("n").isNull(), F.lit(float(np.log10(new))))
              .otherwise(F.log10(F.col("n") + new * F.pow(F.lit(10.0), "score")) - F.col("score"))).alias("score"))


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; fold 2 of 7 is held out from learning."""
    scores = with_scores(read_table(spark, data_dir, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
