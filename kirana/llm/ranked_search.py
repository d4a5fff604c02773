"""Rank documents for search texts by the words that they share.

Documents are searched in shards. A shard has a posting list for each word:
the documents that hold it, in order, with the word's impact on their score,
and a sparse table that gives the greatest impact in any stretch of the list.
The sum of these over a search text's words bounds the score of all documents
of an interval. The interval with the highest bound is split at a document of
greatest impact, which gets its score, and both halves get bounds of their
own. Intervals whose bound is below the worst of the best documents found so
far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.ranking import best_rows
from kirana.llm.stored import stored
from kirana.llm.words import LOWER, slices, text_bytes
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

#: Search texts go to the tasks in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
#: A shard has about so many postings; its tables take about 100 bytes for each.
SHARD_POSTINGS = 1 << 18
#: So many pairs of an interval and a word are looked up at a time.
LOOKUPS = 1 << 16
NO_ID = np.iinfo(np.int64).max
PLACE = np.int64(2**32 - 1)


def terms(column: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All terms of a column of texts, and the number of each one's text. A
    term is a longest run of ASCII letters, digits and non-ASCII characters,
    with A to Z as a to z. Nulls have none."""
    data, edges = text_bytes(column)
    plain = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(edges), pa.py_buffer(_PLAIN[data])])
    parts = pc.split_pattern(plain, " ")
    texts = np.repeat(np.arange(len(column)), np.diff(parts.offsets.to_numpy()))
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    return texts[full.to_numpy(zero_copy_only=False)], words.filter(full).dictionary_encode()


@dataclass
class SearchTexts:
    """A block of search texts: the words of all of them, and for each text
    the places of its words there and how often it has each."""

    ids: list
    vocabulary: pa.Array
    words: list[np.ndarray]
    times: list[np.ndarray]

    @staticmethod
    def of(rows: list[tuple[int | None, str | None]]) -> SearchTexts:
        texts, found = terms(pa.array([text for _, text in rows], pa.string()))
        codes, edges = found.indices.to_numpy().astype(np.int64), np.searchsorted(texts, np.arange(len(rows) + 1))
        each = [np.unique(codes[a:b], return_counts=True) for a, b in zip(edges, edges[1:])]
        return SearchTexts([item for item, _ in rows], found.dictionary, [x for x, _ in each], [n for _, n in each])


def search_blocks(items: DataFrame) -> Iterator[SearchTexts]:
    """The search texts in blocks of bounded size."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "") + 100
        if size >= BLOCK_BYTES:
            yield SearchTexts.of(block)
            block, size = [], 0
    if block:
        yield SearchTexts.of(block)


def with_term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For each document with a term its number of terms (n), and which words
    of the vocabulary it holds how often (words, times)."""
    lists = pa.list_(pa.int32())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, found = terms(batch.column("text"))
            n = np.bincount(texts, minlength=batch.num_rows)
            place = pc.fill_null(pc.index_in(found.dictionary, value_set=vocabulary), -1).to_numpy()
            codes = place[found.indices.to_numpy()] if len(place) else np.empty(0, np.int64)
            pairs, times = np.unique(texts[codes >= 0] << 32 | codes[codes >= 0], return_counts=True)
            edges = pa.array(np.searchsorted(pairs >> 32, np.arange(batch.num_rows + 1)).astype(np.int32))
            held = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (pairs & PLACE, times)]
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *held],
                schema=pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("words", lists), ("times", lists)]))
            yield rows.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n long, words array<int>, times array<int>")


class Shard:
    """The posting lists of some documents, one after the other."""

    def __init__(self, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(words, kind="stable")
        self.keys = np.r_[words[order].astype(np.int64) << 32 | docs[order], NO_ID]
        self.impacts = np.r_[impacts[order], 0]
        # row k has, for each posting, the greatest impact of the 2**k that begin there, and its place
        rows = [self.impacts << 32 | np.arange(len(self.keys))]
        longest = int(np.bincount(words).max(initial=1))
        for half in (2**k for k in range(longest.bit_length() - 1)):
            wider = rows[-1].copy()
            np.maximum(rows[-1][:-half], rows[-1][half:], out=wider[:-half])
            rows.append(wider)
        self.greatest = np.array(rows)
        self.level = np.r_[0, np.floor(np.log2(np.arange(1, longest + 1)))].astype(np.int64)

    def find(self, words: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """For each document (a row) and word (a column) where that document
        is or would be in the word's list."""
        return np.searchsorted(self.keys, words << 32 | docs[:, None])

    def peaks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The greatest impact in each stretch of a list, with its place in
        the lower 32 bits; 0 for an empty one."""
        level = self.level[end - start]
        found = np.maximum(self.greatest[level, start], self.greatest[level, np.maximum(end - (1 << level), 0)])
        return np.where(end > start, found, 0)

    def search(self, words: np.ndarray, weights: np.ndarray, best: Best, ids: np.ndarray) -> None:
        """Offer all documents to ``best`` that can be among the best."""
        low, high = np.array([0]), np.array([len(ids)])
        bound = (self.peaks(self.find(words, low), self.find(words, high)) >> 32) @ weights
        together = 8
        while True:
            open_ = bound >= best.least
            low, high, bound = low[open_], high[open_], bound[open_]
            if not len(bound):
                return
            together = min(2 * together, max(1, LOOKUPS // len(words)))
            first = np.argpartition(-bound, together)[:together] if len(bound) > together else np.arange(len(bound))
            a, b = low[first], high[first]
            start, end = self.find(words, a), self.find(words, b)
            peak = self.peaks(start, end)
            top = np.argmax((peak >> 32) * weights, axis=1)
            split = self.keys[np.take_along_axis(peak, top[:, None], 1)[:, 0] & PLACE] & PLACE
            at = self.find(words, split)
            held = self.keys[at] == (words << 32 | split[:, None])
            best.offer((self.impacts[at] * held) @ weights, ids[split])
            halves = [(self.peaks(x, y) >> 32) @ weights for x, y in ((start, at), (at + held, end))]
            low, high, bound = (np.r_[np.delete(old, first), new] for old, new in (
                (low, np.r_[a, split + 1]), (high, np.r_[split, b]), (bound, np.concatenate(halves))))


class Best:
    """The ``k`` documents with the highest scores above 0, equal scores by
    ascending id; ``least`` is what another one needs to be among them."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, ids = np.r_[self.scores, scores[enough]], np.r_[self.ids, ids[enough]]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put counted documents together to pieces of about ``SHARD_POSTINGS``."""
    held, size = [], 0
    for batch in batches:
        postings = np.diff(batch.column("words").offsets.to_numpy())
        piece = (size + np.cumsum(postings)) // SHARD_POSTINGS
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            held.append(batch.slice(a, b - a))
            size += int(postings[a:b].sum())
            if size >= SHARD_POSTINGS:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each search text:
    item_id, rank (from 1), doc_id and score; equal scores by ascending id.

    Takes doc_id and text, and item_id and text. A word's weight falls with
    the number of documents that hold it, and its impact on a document's
    score grows with its occurrences there and falls with the document's
    length. Only scores above 0 count. Null texts have no words. Rows that
    share an id are separate documents or search texts; a document without
    one comes last among equal scores. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = [stored(_block_ranked(docs, block, k), "ranked") for block in search_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)


def _block_ranked(docs: DataFrame, block: SearchTexts, k: int) -> DataFrame:
    counted = stored(with_term_counts(docs, block.vocabulary), "term-counts")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()  # a block's words
    weights = np.zeros(len(block.vocabulary), np.int64)
    for word, count in holding:
        weights[word] = math.floor(1000 * math.log((2 * n + 2) / (2 * count + 1)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in block.ids]
        for batch in shards(batches):
            column = batch.column("words")
            docs_of = np.repeat(np.arange(batch.num_rows), np.diff(column.offsets.to_numpy()))
            words, times = (batch.column(x).flatten().to_numpy().astype(np.int64) for x in ("words", "times"))
            length = 100 - 25 + 25 * batch.column("n").to_numpy() * n // total
            shard = Shard(words, docs_of, 10**9 * times // (1000 * times + 12 * length[docs_of]))
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            for own, times, found in zip(block.words, block.times, best):
                if len(own):
                    shard.search(own, weights[own] * times, found, ids)
        ids = np.concatenate([x.ids for x in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(x.ids) for x in best])),
             pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([x.scores for x in best]))],
            ["item", "doc_id", "score"])

    found = counted.mapInArrow(searched, "item long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), "item long, item_id long")
    return best_rows(found, "item", [F.desc("score"), F.asc_nulls_last("doc_id")], k).join(F.broadcast(names), "item").select(
        "item_id", "rank", "doc_id", "score")  # a block's ids


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that are most like each benchmark text."""
    return ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: The report in DuckDB SQL, by scoring every document that shares a word.
SEARCH_REPORT_SQL = r"""
WITH terms AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
counts AS (SELECT kind, id, term, count(*) AS times FROM terms GROUP BY ALL),
lengths AS (SELECT id, sum(times)::BIGINT AS n FROM counts WHERE kind = 'doc' GROUP BY id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus WHERE kind = 'doc' GROUP BY term),
scores AS (
    SELECT i.id AS item_id, d.id AS doc_id,
           sum(i.times * weight * ((1000000000 * d.times) // (1000 * d.times + 12 * (75 + 25 * n * docs // total))))::BIGINT AS score
    FROM counts i JOIN counts d ON i.term = d.term AND i.kind = 'item' AND d.kind = 'doc'
    JOIN weights w ON w.term = i.term JOIN lengths l ON l.id = d.id, corpus
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

_PLAIN = LOWER.copy()
_PLAIN[[x for x in range(128) if not chr(x).isalnum()]] = 32
