"""Compress vectors to short codes: product quantisation in whole numbers.

A vector is cut into parts, and each part becomes the number of the nearest
entry in that part position's codebook. To learn the codebooks, the parts of
each position are sorted along a Hilbert curve and kept in blocks of
neighbours. A block knows the box that holds its parts, and their sum. In
each round the distances between a box and the entries leave a short list of
entries that can be nearest to any part in it. If one is left, the block's
sum is all that the round needs; otherwise its parts are compared with the
short list only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.stored import stored
from kirana.llm.vectors import matrix, whole_vectors
from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
BLOCK = 256
#: Bits of a Hilbert key.
KEY_BITS = 62


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of whole numbers of ``bits`` bits) on a
    Hilbert curve through all dimensions, in steps of the whole space's
    2**bits grid."""
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(dims):
            inverted = (x[d] >> bit & 1).astype(bool)
            swap = np.where(inverted, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= parity
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (x[d] >> bit & 1)
    return key


def parts_along_curve(vectors: DataFrame, width: int) -> DataFrame:
    """One row for each part of each vector: row, part (its position), key
    (its place on the curve) and values."""
    size = width // PARTS
    bits = max(1, min(16, KEY_BITS // max(size, 1)))
    spread = vectors.select(F.explode("values").alias("x")).agg(F.avg("x"), F.stddev_pop("x")).first()
    middle, step = spread[0] or 0.0, max(6 * (spread[1] or 0.0) / 2**bits, 1.0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = matrix(batch.column("values"), width).reshape(-1, size)
            # the curve's cells reach three standard deviations to both sides; what lies beyond joins the last
            cells = np.clip((parts - middle) / step + 2**(bits - 1), 0, 2**bits - 1).astype(np.int64)
            keys = hilbert_keys(cells[:, :KEY_BITS], bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("row").to_numpy(), PARTS)),
                 pa.array(np.tile(np.arange(PARTS, dtype=np.int32), batch.num_rows)), pa.array(keys),
                 lists(parts.astype(np.int32))], ["row", "part", "key", "values"])

    return vectors.select("row", "values").mapInArrow(cut, "row long, part int, key long, values array<int>")


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a column with a list for each row."""
    edges = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(rows.ravel()))


def blocks(parts: DataFrame, size: int) -> DataFrame:
    """Neighbours on the curve, ``BLOCK`` parts of one position at most: their
    rows and values, one after the other, and the box and sum of these."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, values = batch.column("part").to_numpy(), matrix(batch.column("values"), size)
            first = np.flatnonzero(np.r_[True, position[1:] != position[:-1]])
            begin = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(first, [*first[1:], len(position)])])
            edges = np.r_[begin, len(position)]
            members = [pa.ListArray.from_arrays(pa.array((edges * n).astype(np.int32)), flat) for n, flat in (
                (1, batch.column("row")), (size, pa.array(values.ravel().astype(np.int32))))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(position[begin]), *members, lists(np.minimum.reduceat(values, begin).astype(np.int32)),
                 lists(np.maximum.reduceat(values, begin).astype(np.int32)), lists(np.add.reduceat(values, begin))],
                ["part", "rows", "values", "low", "high", "total"])

    # the row's number splits a crowd of equal parts over several tasks
    return parts.repartitionByRange("part", "key", "row").sortWithinPartitions("part", "key").mapInArrow(
        packed, "part int, rows array<long>, values array<int>, low array<int>, high array<int>, total array<long>")


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box (a row) and each entry (a column) whether the entry can be
    nearest to a point in the box: whether its least distance is no more than
    the greatest distance of every other one."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return least <= greatest.min(axis=1, keepdims=True)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each point, the first of several, and its squared distance."""
    found, least = np.zeros(len(points), np.int64), None
    for k, entry in enumerate(entries):
        gap = points - entry
        distance = np.einsum("ij,ij->i", gap, gap)
        if least is None:
            least = distance
        else:
            found[distance < least] = k
            least = np.minimum(least, distance)
    return found, least


class Blocks:
    """A batch of blocks, and which entries each one's parts can be nearest to."""

    def __init__(self, batch: pa.RecordBatch, codebooks: np.ndarray):
        size, self.codebooks = codebooks.shape[2], codebooks
        self.part, edges = batch.column("part").to_numpy(), batch.column("rows").offsets.to_numpy()
        self.edges, self.rows = edges - edges[0], batch.column("rows").flatten().to_numpy()
        self.values = batch.column("values").flatten().to_numpy().reshape(-1, size).astype(np.int64)
        self.total = matrix(batch.column("total"), size)
        low, high = (matrix(batch.column(x), size) for x in ("low", "high"))
        self.listed = np.zeros((len(self.part), codebooks.shape[1]), bool)
        for part in np.unique(self.part):
            own = self.part == part
            self.listed[own] = short_lists(low[own], high[own], codebooks[part])

    def nearest(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all parts in ``some`` of the blocks: where they are in the
        batch, the nearest entry, and the squared distance to it."""
        found = []
        for block in some:
            at, listed = np.arange(self.edges[block], self.edges[block + 1]), np.flatnonzero(self.listed[block])
            entry, distance = nearest(self.values[at], self.codebooks[self.part[block], listed])
            found.append((at, listed[entry], distance))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def moved(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry in the middle of the parts
    that are nearest to it, rounded down. Unused entries stay."""
    positions, entries, size = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((positions * entries, size), np.int64), np.zeros(positions * entries, np.int64)
        for batch in batches:
            held = Blocks(batch, codebooks)
            alone = held.listed.sum(axis=1) == 1
            sole = held.part[alone] * entries + np.argmax(held.listed[alone], axis=1)
            np.add.at(total, sole, held.total[alone])
            np.add.at(n, sole, np.diff(held.edges)[alone])
            at, entry, _ = held.nearest(np.flatnonzero(~alone))
            place = np.repeat(held.part, np.diff(held.edges))[at] * entries + entry
            n += np.bincount(place, minlength=len(n))
            for d in range(size):
                total[:, d] += np.bincount(place, held.values[at, d], len(n)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), lists(total)], ["entry", "n", "total"])

    new = codebooks.reshape(-1, size).copy()
    sums = table.mapInArrow(summed, "entry long, n long, total array<long>").select("entry", "n", F.posexplode("total"))
    for entry, place, total, n in sums.groupBy("entry", "pos").agg(F.sum("col"), F.sum("n")).where("sum(n) > 0").collect():
        new[entry, place] = total // n  # as many rows as the codebooks have numbers
    return new.reshape(codebooks.shape)


def part_codes(table: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The number of the nearest entry to each part, and the squared distance:
    row, part, entry, distance."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Blocks(batch, codebooks)
            _, entry, distance = held.nearest(np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.rows), pa.array(np.repeat(held.part, np.diff(held.edges))), pa.array(entry), pa.array(distance)],
                ["row", "part", "entry", "distance"])

    return table.mapInArrow(coded, "row long, part int, entry long, distance long")


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Compress the vectors of a table (vec_id, label, embedding).

    Returns vec_id, label, code (two hex digits for each part) and error (the
    squared distance between vector and code, both times ``SCALE``), and the
    codebooks by part, entry and place. The codebooks start from the vectors
    with the smallest ids. Vectors that are null or hold null, NaN or infinite
    components are left out. Shorter vectors count as filled up with zeros.
    Rows that share an id get a row each. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, SCALE, "vec_id", "label")
    width = -(-max(whole.agg(F.max(F.size("values"))).first()[0] or 0, 1) // PARTS) * PARTS
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "values").limit(ENTRIES).select("values").toArrow()["values"]
    start = matrix(first.combine_chunks(), width)
    codebooks = start.reshape(len(start), PARTS, width // PARTS).swapaxes(0, 1)
    table = stored(blocks(parts_along_curve(whole, width), width // PARTS), "vector-blocks")
    for _ in range(ROUNDS):
        codebooks = moved(table, codebooks)
    digits = F.sum(F.expr(f"shiftleft(entry, 8 * ({PARTS - 1} - part))"))
    coded = part_codes(table, codebooks).groupBy("row").agg(
        F.lower(F.lpad(F.hex(digits), 2 * PARTS, "0")).alias("code"), F.sum("distance").alias("error"))
    return coded.join(whole.select("row", "vec_id", "label"), "row").select("vec_id", "label", "code", "error"), codebooks


def code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector, what it loses by itself and with all vectors
    of its label, and a digest of the codebooks."""
    coded, codebooks = compressed(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
