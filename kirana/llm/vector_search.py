"""Find the vectors with the highest inner products with given ones, exactly.

Each component of a search vector is a term, and a shard's column of that
component is the term's posting list. The least and greatest value in the
column bound what the term can add to a score. Terms that together can't lift
a score to what is needed are non-essential: a shard's vectors are scored by
the essential terms first, and the others are looked up only for vectors that
can still make it. What is needed is known from the start, as each search
vector meets one shard beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.ranking import best_rows
from kirana.llm.stored import stored
from kirana.llm.vectors import matrix, whole_vectors
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

SCALE = 64
#: Vectors in a shard, and search vectors that meet it at a time.
SHARD, SEARCHED = 8192, 1024
#: Non-essential terms that are looked up before vectors are given up again.
STEP = 8
PACKED = "rows array<long>, ids array<long>, values array<int>"


class Vectors:
    """Vectors of a block: the number of each one's row, its id and values."""

    def __init__(self, rows: pa.ListScalar, ids: pa.ListScalar, values: pa.ListScalar):
        self.rows, self.ids = rows.values.to_numpy(), ids.values
        self.values = values.values.to_numpy().reshape(len(self.rows), -1)

    def order(self) -> np.ndarray:
        """Ids as numbers to sort by; a missing one comes last."""
        return self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()


class Shard(Vectors):
    """Vectors to be searched, with a posting list for each component."""

    def __init__(self, rows: pa.ListScalar, ids: pa.ListScalar, values: pa.ListScalar):
        super().__init__(rows, ids, values)
        self.low, self.high = self.values.min(axis=0).astype(np.int64), self.values.max(axis=0).astype(np.int64)
        largest = max(-int(self.low.min()), int(self.high.max()), 1)
        self.postings, self.largest = np.ascontiguousarray(self.values.T, np.float64), largest
        self.small = self.postings.astype(np.float32)

    def search(self, searched: Vectors, needed: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each search vector its place, and the places and scores of its
        ``k`` best matches that reach ``needed``. A row doesn't match itself."""
        values = searched.values.astype(np.int64)
        exact = self.values.shape[1] * self.largest * int(np.abs(values).max(initial=0)) < 2**24
        postings = self.small if exact else self.postings  # floats that hold every sum exactly
        values = values.astype(postings.dtype)
        bounds = np.maximum(searched.values * self.low, searched.values * self.high)
        terms = np.argsort(-bounds, axis=1)
        # what the terms from each place on can add
        rest = np.cumsum(np.take_along_axis(bounds, terms, 1)[:, ::-1], axis=1)[:, ::-1]
        rest = np.c_[rest, np.zeros(len(rest), np.int64)]
        essential = np.where(rest < needed[:, None], np.arange(rest.shape[1]), rest.shape[1] - 1).min(axis=1)
        order = self.order()
        for place, (own, least, done) in enumerate(zip(searched.rows, needed, essential)):
            if rest[place, 0] < least:
                continue
            first = terms[place, :done]
            score = values[place, first] @ postings[first]
            near = np.flatnonzero(score + rest[place, done] >= least)
            score = score[near]
            while done < terms.shape[1] and len(near):
                more = terms[place, done:done + STEP]
                done += len(more)
                score = score + values[place, more] @ postings[more[:, None], near]
                still = score + rest[place, done] >= least
                near, score = near[still], score[still]
            other = self.rows[near] != own
            near, score = near[other], score[other]
            if len(near) > k:
                some = score >= np.partition(score, -k)[-k]
                near, score = near[some], score[some]
            best = np.lexsort((order[near], -score))[:k]
            yield place, near[best], score[best].astype(np.int64)


def packed(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """Vectors in blocks of ``size`` at most, one to a row."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, size - n))
                n, batch = n + held[-1].num_rows, batch.slice(held[-1].num_rows)
                if n == size:
                    yield block(held)
                    held, n = [], 0
        if n:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        values = np.concatenate([matrix(x.column("values"), width) for x in held]).astype(np.int32)
        columns = [table["row"].combine_chunks(), table["vec_id"].combine_chunks(), pa.array(values.ravel())]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns], ["rows", "ids", "values"])

    return vectors.select("row", "vec_id", "values").mapInArrow(blocks, PACKED)


def best_matches(vectors: DataFrame, wanted: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner products with each vector that
    fulfils ``wanted``: query_id, rank (from 1), vec_id and score.

    Takes vec_id and embedding; components are rounded down to multiples of
    1 / ``SCALE`` and scores are in units of its square. Equal scores go by
    ascending id, a missing one last. A row isn't compared with itself, but
    with others of its id; each row has matches of its own. Vectors that are
    null or hold null, NaN or infinite components take no part, and shorter
    vectors count as filled up with zeros. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, SCALE, F.col("vec_id").cast("long").alias("vec_id"), wanted.alias("wanted"))
    width = max(whole.agg(F.max(F.size("values"))).first()[0] or 0, 1)
    shards = stored(packed(whole, width, SHARD), "shards")
    pilot = shards.limit(1).toArrow().combine_chunks().to_batches()  # one shard
    if not pilot:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def with_needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the score that a match needs at least, as there are ``k`` with it."""
        shard = Shard(*(pilot[0].column(x)[0] for x in ("rows", "ids", "values")))
        for batch in batches:
            needed = []
            for columns in zip(*batch.columns):
                searched = Vectors(*columns)
                least = np.full(len(searched.rows), -2**62)
                for place, _, scores in shard.search(searched, least.copy(), k):
                    if len(scores) == k:
                        least[place] = scores[-1]
                needed.append(least.tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(needed, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "needed"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for rows, ids, values, needed, *columns in zip(*batch.columns):
                if last is None or not columns[0].equals(last[0]):
                    last = columns[0], Shard(*columns)
                shard, vectors = last[1], Vectors(rows, ids, values)
                found = list(shard.search(vectors, needed.values.to_numpy(), k))
                if not found:
                    continue
                places = np.repeat([x for x, _, _ in found], [len(near) for _, near, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(vectors.rows[places]), vectors.ids.take(pa.array(places)),
                     shard.ids.take(pa.array(np.concatenate([x for _, x, _ in found]))),
                     pa.array(np.concatenate([x for _, _, x in found]))], ["query", "query_id", "vec_id", "score"])

    queries = stored(packed(whole.where("wanted"), width, SEARCHED).mapInArrow(
        with_needed, PACKED + ", needed array<long>"), "searched")
    # every search vector has to meet every shard: a pair of blocks is one row
    pairs = queries.crossJoin(shards.toDF("shard_rows", "shard_ids", "shard_values"))
    found = pairs.mapInArrow(searched, "query long, query_id long, vec_id long, score long")
    return best_rows(found, "query", [F.desc("score"), F.asc_nulls_last("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return best_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
