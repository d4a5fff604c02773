"""Group documents that are nearly the same.

A document is a weighted set of shingles, runs of five words. Improved
consistent weighted sampling draws shingles from it such that two documents
draw the same one with a probability equal to their weighted Jaccard
similarity. Documents that agree on several draws in a row meet in a bucket,
and there each is compared in full with one centre only. So the work grows
with the number of documents, not with the pairs in a bucket.

In a family that shares a template, two documents may be near copies of each
other while their bucket's centre is merely alike. Such documents draw again,
only from what neither the centre nor one more of its company has, and meet in
smaller buckets that have centres of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.stored import stored
from kirana.llm.words import Spans, Words, mixed, slices
from kirana.operators.linking import connected
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

WIDTH = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 miss each other in all buckets once in 4000 times.
BANDS, ROWS = 16, 4
#: Shingles share so many counters for their document frequency. That blurs
#: shares of documents below about one in a hundred, in a corpus of any size.
COUNTERS = 2**16
#: The weight of a shingle that all documents have, against a rare one. It is
#: near 1 because a large family makes its own shingles frequent, and must not
#: fall apart for that.
COMMONEST = 0.8
#: Documents that are merely alike to their centre, from this similarity on, draw
#: again for so many buckets, so many times for each, and do so twice at most.
ALIKE = 0.3
MORE_BANDS, MORE_ROWS, TURNS = 16, 2, 2
MARKS = 2**26


class Shingles:
    """The distinct shingles of each text of a column, in order of text and
    name. A text of fewer than five words is one shingle."""

    def __init__(self, column: pa.Array):
        words = Words(column)
        short = np.flatnonzero((np.diff(words.edges) > 0) & (np.diff(words.edges) < WIDTH))
        starts = np.r_[words.windows(WIDTH), words.edges[short]]
        ends = np.r_[starts[:len(starts) - len(short)] + WIDTH, words.edges[short + 1]]
        text = np.searchsorted(words.edges, starts, "right").astype(np.uint64) - np.uint64(1)
        names = Spans(words.hashes).name(starts, ends)
        keys, self.times = np.unique(text << np.uint64(48) | names >> np.uint64(16), return_counts=True)
        self.text = (keys >> np.uint64(48)).astype(np.int64)
        self.names = keys & np.uint64(2**48 - 1)

    def counters(self) -> np.ndarray:
        return (self.names % np.uint64(COUNTERS)).astype(np.int64)

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        """Term frequency, damped, times the rarity among all documents."""
        return (1 + np.log(self.times)) * rarity[self.counters()]


def rarities(docs: DataFrame) -> np.ndarray:
    """The weight of each counter's shingles by their inverse document
    frequency: 1 up to a hundredth of all documents, ``COMMONEST`` for all."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            total += np.bincount(Shingles(batch.column("text")).counters(), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"counter": np.arange(COUNTERS), "n": total})

    found = docs.select("text").mapInArrow(counted, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toPandas()
    share = np.zeros(COUNTERS)
    share[found["counter"]] = found["n"] / max(docs.count(), 1)
    idf = -np.log(np.clip(share, 0.01, 1)) / np.log(100)
    return COMMONEST + (1 - COMMONEST) * idf


def samples(text: np.ndarray, names: np.ndarray, weights: np.ndarray, draws: int) -> np.ndarray:
    """For each text with shingles (a row) and each draw (a column), a 32-bit
    name of the shingle drawn and of its weight's step. ``text`` has the
    number of each shingle's text, in ascending order."""
    begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    out = np.empty((len(begin), draws), np.uint64)
    log_weight = np.log(weights).astype(np.float32)
    low = np.uint64(0xFFFF)
    for k in range(draws):
        bits = mixed(names, k)
        r = _GAMMA[bits >> np.uint64(48)]
        log_c = _LOG_GAMMA[bits >> np.uint64(32) & low]
        beta = _UNIT[bits >> np.uint64(16) & low]
        step = np.floor(log_weight / r + beta)
        log_a = log_c - r * (step - beta + 1)
        order = (np.clip(log_a, -250, 250) * 2**22).astype(np.int64) + 2**31
        name = (bits + step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(order.astype(np.uint64) << np.uint64(32) | name, begin) & np.uint64(0xFFFFFFFF)
    return out


def buckets(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The buckets (doc_id, buckets) of each document: a wide one for each
    band of draws, and a narrow one for each two neighbouring bands."""
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles = Shingles(batch.column("text"))
            if not len(shingles.text):
                continue
            drawn = samples(shingles.text, shingles.names, shingles.weights(rarity), BANDS * ROWS).reshape(-1, BANDS, ROWS)
            wide = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), drawn.shape[:2])
            for row in range(ROWS):
                wide = mixed(wide ^ drawn[:, :, row])
            names = np.concatenate([wide, mixed(wide + mixed(np.roll(wide, 1, axis=1)))], axis=1)
            edges = np.arange(len(names) + 1, dtype=np.int32) * 2 * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.unique(shingles.text))),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(names.ravel().view(np.int64)))], ["doc_id", "buckets"])

    return docs.mapInArrow(banded, "doc_id long, buckets array<long>")


def of_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (doc_id). A bitmap of
    hashed ids, of ``MARKS`` bits at any size, sorts out most of the others
    before texts are shuffled."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)) + 1
    marks = np.zeros((-(-MARKS // 32768), 4096), np.uint8)
    for block, held in ids.groupBy(F.bitmap_bucket_number(place)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place))).toLocalIterator():
        marks[block - 1] = np.frombuffer(held, np.uint8)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1
        return pd.Series(marks.ravel()[at >> 3] >> (at & 7) & 1 == 1)

    return docs.where(marked(place)).join(ids, "doc_id", "left_semi")


def comparisons(pairs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The similarity of each document's text and its centre's (``other``):
    their weighted Jaccard similarity, or the plain one if that is greater.
    So a family's shingles can't become so common by its own size that it
    falls apart. ``buckets`` is where a document that is merely alike goes on,
    by what its text has and neither its centre's nor the ``spare`` one has."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches), "other"):
            one, two = (Shingles(batch.column(x)) for x in ("text", "other"))
            both = np.r_[one.text, two.text].astype(np.uint64) << np.uint64(48) | np.r_[one.names, two.names]
            order = np.argsort(both, kind="stable")
            weight = np.r_[one.weights(rarity), two.weights(rarity)][order]
            shared = np.flatnonzero(both[order][1:] == both[order][:-1])
            n, pair = batch.num_rows, (both[order] >> np.uint64(48)).astype(np.int64)
            common = np.bincount(pair[shared], np.minimum(weight[shared], weight[shared + 1]), n)
            weighted = common / np.maximum(np.bincount(pair, weight, n) - common, 1e-9)
            common = np.bincount(pair[shared], minlength=n)
            plain = common / np.maximum(np.bincount(pair, minlength=n) - common, 1)
            similar = np.maximum(weighted, plain)
            alike = (similar >= ALIKE) & (similar < SIMILARITY)
            spare = Shingles(pc.if_else(pa.array(alike), batch.column("spare"), ""))
            known = np.r_[two.text, spare.text].astype(np.uint64) << np.uint64(48) | np.r_[two.names, spare.names]
            rest = alike[one.text] & ~np.isin(one.text.astype(np.uint64) << np.uint64(48) | one.names, known)
            further = [[] for _ in range(n)]
            if rest.any():
                drawn = samples(one.text[rest], one.names[rest], one.weights(rarity)[rest], MORE_BANDS * MORE_ROWS)
                texts = np.unique(one.text[rest])
                centre = batch.column("leader").to_numpy()[texts].view(np.uint64)
                names = mixed(centre)[:, None] + np.arange(MORE_BANDS, dtype=np.uint64)
                for row in range(MORE_ROWS):
                    names = mixed(names ^ drawn[:, row::MORE_ROWS])
                for text, own in zip(texts, names.view(np.int64).tolist()):
                    further[text] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("leader"), pa.array(similar), pa.array(further, pa.list_(pa.int64()))],
                ["doc_id", "leader", "similarity", "buckets"])

    return pairs.mapInArrow(compared, "doc_id long, leader long, similarity double, buckets array<long>")


def crowded(every: DataFrame) -> DataFrame:
    """Buckets that hold several documents, with their number (n)."""
    several = every.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return stored(every.join(several, "bucket"), "buckets")


def links(docs: DataFrame, distinct: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Pairs (a, b) of similar documents. Only documents in ``distinct``
    (doc_id), one for each text, take part."""
    every = buckets(docs, rarity).join(distinct, "doc_id", "left_semi")
    met = crowded(every.select("doc_id", F.explode("buckets").alias("bucket")))
    # the original of a family meets more of its copies than these meet each other
    central = met.groupBy("doc_id").agg(F.sum("n").alias("meetings"))
    leaders = met.join(central, "doc_id").groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("meetings"), "doc_id")).alias("leader"))
    texts = stored(of_documents(docs, met.select("doc_id").distinct()), "compared-texts")
    found = []
    for turn in range(TURNS + 1):
        pairs = met.join(leaders, "bucket").where("doc_id != leader").select("doc_id", "leader").distinct()
        pairs = stored(pairs, "pairs")
        company = pairs.groupBy("leader").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("company"))
        centres = company.join(texts.toDF("leader", "other"), "leader").join(texts.toDF("company", "spare"), "company")
        both = pairs.join(texts, "doc_id").join(centres, "leader")
        compared = stored(comparisons(both, rarity), "comparisons")
        found.append(compared.where(F.col("similarity") >= SIMILARITY).select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
        if turn < TURNS:
            met = crowded(compared.select("doc_id", F.explode("buckets").alias("bucket")))
            # each bucket chooses for itself, so that a pair missed in one has a chance in the next
            leaders = met.groupBy("bucket").agg(F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("leader"))
    return reduce(DataFrame.unionAll, found)


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """The group of each document: doc_id and group_id, the smallest doc_id
    among its near copies.

    Two documents are near copies if their similarity (see ``similarities``)
    is at least ``SIMILARITY``, or if a chain of near copies connects them. Takes
    doc_id and text; other columns are ignored. Equal texts are always one
    group, also null and empty ones; a null counts as an empty text. Texts
    without words are near copies of equal ones only. A document without an
    id has no group. Rows that share an id share a group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc_id is not null")
    rarity = rarities(docs)
    prints = docs.select("doc_id", F.xxhash64("text").alias("p"), F.xxhash64(F.lit(1), "text").alias("q"))
    firsts = prints.groupBy("p", "q").agg(F.min("doc_id").alias("original")).checkpoint()
    distinct = firsts.select(F.col("original").alias("doc_id"))
    groups = connected(links(docs, distinct, rarity)).toDF("original", "group_id")
    originals = firsts.join(groups, "original", "left").select(
        "p", "q", F.coalesce("group_id", "original").alias("group_id"))
    return prints.join(originals, ["p", "q"]).select("doc_id", "group_id")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def _gamma_quantiles(n: int = 2**16) -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, by inverting 1 - (1 + x) / e**x."""
    x = np.linspace(0, 40, 2**20)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


_UNIT = ((np.arange(2**16) + 0.5) / 2**16).astype(np.float32)
_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_gamma_quantiles()).astype(np.float32)
