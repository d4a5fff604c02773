"""Words of texts, as the operators of this package count them.

A word is a longest run of characters other than the space and the ASCII
control characters tab to carriage return. The helpers work on Arrow
batches inside tasks, a bounded number of bytes at a time, so that memory
depends neither on the table nor on how many long texts lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
COUNTED_WORDS = 2_000_000
#: Sums of powers can't tell some regular patterns of this many bytes apart.
LONG_WORD = 256
SPACES = b" \t\n\x0b\x0c\r"


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text (a
    longer text makes a piece of its own)."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0),
                             dtype=np.int64)
        piece = (np.cumsum(lengths) - lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column, one after the other, and
    where each text begins (with the end as last entry). Nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[edges[0]:edges[-1]], edges - edges[0]


class Words:
    """The words of a column of texts: where each begins and ends among the
    bytes, a 64-bit hash of each, and in ``edges`` the number of the first
    word of each text (with the number of words as last entry).
    ``text_edges`` has the same for bytes. With ``lower``, A to Z are read
    as a to z."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, texts = text_bytes(column)
        if lower:
            self.data = LOWER[self.data]
        self.text_edges = texts
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # a word at the end of one text doesn't go on in the next
        inner = texts[1:-1]
        touching = inner[inside[inner] & inside[inner + 1]]
        begins[touching] = ends[touching] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.edges = np.searchsorted(self.starts, texts)
        self.hashes = Spans(_BYTE_NAMES[self.data]).name(self.starts, self.ends)
        for k in np.flatnonzero(self.ends - self.starts >= LONG_WORD):
            digest = blake2b(self.data[self.starts[k]:self.ends[k]].tobytes(), digest_size=8).digest()
            self.hashes[k] = int.from_bytes(digest, "little")

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """For each word, the place of its text in the column."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))

    def windows(self, width: int) -> np.ndarray:
        """The first words of all windows of ``width`` words inside a text."""
        left = np.repeat(self.edges[1:], np.diff(self.edges)) - np.arange(len(self))
        return np.flatnonzero(left >= width)


def word_counts(docs: DataFrame, group: str, lower: bool = False) -> DataFrame:
    """How often each word occurs in the texts of each group: ``group``, the
    word's hash and n.

    Tasks add up their own words first, so that a word's count reaches the
    shuffle once per task and not once per text.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, (words, n) in held.items():
                for a in range(0, len(words), 100_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(words[a:a + 100_000]), pa.string()),
                         pa.array(words[a:a + 100_000].view(np.int64)), pa.array(n[a:a + 100_000])],
                        [group, "word", "n"])
            held.clear()

        for batch in slices(batches):
            names = batch.column(group).to_pylist()
            words = Words(batch.column("text"), lower)
            texts = words.texts()
            for name in set(names):
                own = np.array([x == name for x in names])
                found, n = np.unique(words.hashes[own[texts]], return_counts=True)
                held[name] = _added(held.get(name), (found, n))
            if sum(len(words) for words, _ in held.values()) > COUNTED_WORDS:
                yield from flush()
        yield from flush()

    return (docs.select(F.col(group).cast("string").alias(group), "text")
            .mapInArrow(counted, f"{group} string, word long, n long")
            .groupBy(group, "word").agg(F.sum("n").alias("n")))


def _added(one: tuple | None, two: tuple) -> tuple:
    """The sum of two sorted tables of words and counts."""
    if one is None:
        return two
    words = np.concatenate([one[0], two[0]])
    order = np.argsort(words, kind="stable")
    words = words[order]
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    return words[first], np.add.reduceat(np.concatenate([one[1], two[1]])[order], first)


class Spans:
    """Names for spans of a sequence of hashes: equal spans get equal names,
    all over the corpus, because a name depends on nothing but the span."""

    def __init__(self, hashes: np.ndarray):
        powers, self.unwind = _powers(len(hashes))
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[:len(hashes)], out=self.sums[1:])

    def name(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.unwind[start])


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all
    input bits (the finaliser of splitmix64)."""
    x = values + np.uint64(((seed + 1) * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int = 0xD6E8FEB86659FD93) -> list[np.ndarray]:
    """At least the powers 0 to n of an odd base and of its inverse, modulo
    2**64. The longest ones made so far are kept."""
    if not _POWERS or len(_POWERS[0]) <= n:
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(n, x, np.uint64)], dtype=np.uint64)
                      for x in (base, pow(base, -1, 2**64))]
    return _POWERS


_POWERS: list[np.ndarray] = []
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_NAMES = mixed(np.arange(1, 257, dtype=np.uint64))
