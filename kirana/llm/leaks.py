"""Find benchmark passages in a corpus, also slightly edited ones.

A passage with few edits still shares most of its q-grams (strings of q
bytes) with the original, and at nearly the same distance from each other.
So shared q-grams are counted by passage and diagonal (the offset between
the places in document and passage); only where there are enough of them for
the allowed number of edits is the text aligned with the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.stored import stored
from kirana.llm.words import _BYTE_NAMES, LOWER, SPACES, Spans, slices, text_bytes
from kirana.sources.tables import read_table

Q = 12
EDIT_SHARE = 0.05
SHORTEST = 2 * Q
#: About one q-gram in so many bytes is looked for first.
SEGMENT = 16
#: Such a q-gram is frequent if the block has it more often.
FREQUENT = 8
BLOCK_BYTES = 1 << 20
BLOCKS_AT_ONCE = 8
FOUND = "array<struct<item_id long, edits int, end int>>"


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII letters in lower case and white space as spaces."""
    return _PLAIN[data]


def aligned(passage: np.ndarray, text: np.ndarray, width: int, most: int | None = None) -> tuple[int, int]:
    """The fewest edits that turn ``passage`` into a part of ``text`` that
    begins in its first ``width`` bytes, and where that part ends. Only
    alignments that stay within ``width`` diagonals are looked at. Once there
    are more than ``most`` edits, the rest of the passage isn't read."""
    columns = np.arange(width)
    padded = np.full(len(passage) + width, -1, np.int16)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    costs = np.zeros(width, np.int64)
    for row, byte in enumerate(passage):
        skipped = np.r_[costs[1:], costs[-1] + 1] + 1
        costs = np.minimum(costs + (padded[row:row + width] != byte), skipped)
        costs = np.minimum.accumulate(costs - columns) + columns
        if most is not None and row % 32 == 31 and costs.min() > most:
            break
    best = int(np.argmin(costs))
    return int(costs[best]), len(passage) + best


def matches(known: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal hashes: places in ``names`` and in sorted ``known``."""
    low = np.searchsorted(known, names, "left")
    count = np.searchsorted(known, names, "right") - low
    return np.repeat(np.arange(len(names)), count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


class Passages:
    """The q-grams of a block of passages, and what each passage asks for.

    A passage is cut into segments. One q-gram of each, the rarest of the
    block, is looked for in texts: an edit spoils one of them at most, so a
    place that lacks more of them than edits are allowed can't hold the
    passage. In what remains all of the passage's q-grams are counted, each
    once, however often the text repeats it.
    """

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [item for item, _ in items]
        data, edges = text_bytes(pa.array([text for _, text in items], pa.string()))
        self.data, self.edges = plain_bytes(data), edges
        size = np.diff(edges)
        self.edits = np.minimum((EDIT_SHARE * size).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - Q * self.edits
        self.band = self.edits + 1
        at = np.arange(len(data) - Q + 1)
        self.grams = Spans(_BYTE_NAMES[self.data]).name(at, at + Q)
        inside = np.flatnonzero(np.repeat(edges[1:], size)[:len(at)] - at >= Q)
        ordered = np.sort(self.grams[inside])
        times = np.searchsorted(ordered, self.grams, "right") - np.searchsorted(ordered, self.grams, "left")
        segments = np.maximum(self.edits + 1, size // SEGMENT)
        item = np.repeat(np.arange(len(size)), segments)
        nth = np.arange(len(item)) - np.repeat(np.cumsum(segments) - segments, segments)
        begins, ends = (edges[item] + (nth + k) * size[item] // segments[item] for k in (0, 1))
        segment = np.searchsorted(begins, inside, "right") - 1
        whole = inside + Q <= ends[segment]
        inside, segment = inside[whole], segment[whole]
        rarest = np.lexsort((times[inside], segment))
        seeds = inside[rarest[np.flatnonzero(np.r_[True, np.diff(segment[rarest]) > 0])]]
        # frequent ones are left out as far as the rest is enough
        rank = np.empty(len(seeds), np.int64)
        rank[np.lexsort((times[seeds], item))] = nth
        kept = (rank <= self.edits[item]) | (times[seeds] <= FREQUENT)
        seeds, item = seeds[kept], item[kept]
        self.least_seeds = np.bincount(item, minlength=len(size)) - self.edits
        order = np.argsort(self.grams[seeds], kind="stable")
        self.seeds, self.item = self.grams[seeds][order], item[order]
        self.offset = seeds[order] - edges[self.item]
        self.met = np.zeros(2**22, bool)
        self.met[self.seeds >> np.uint64(42)] = True

    def shared(self, item: int, grams: np.ndarray, begin: int, first: int, end: int) -> int:
        """How many of a passage's q-grams a text has on the diagonals of the
        band from ``begin``. The text's own q-grams lie from first to end."""
        own = self.grams[self.edges[item]:self.edges[item + 1] - Q + 1]
        width = 2 * int(self.band[item])
        a, b = max(begin, first), min(begin + len(own) + width - 1, end)
        near = np.zeros(len(own) + width - 1, np.uint64)
        near[a - begin:max(b, a) - begin] = grams[a:max(b, a)]
        met = np.zeros(len(own), bool)
        for diagonal in range(width):
            met |= near[diagonal:diagonal + len(own)] == own
        return int(met.sum())

    def search(self, column: pa.Array) -> list[list[dict]]:
        """For each text the passages in it: item_id, edits, and the byte
        where it ends."""
        data, edges = text_bytes(column)
        data, found = plain_bytes(data), [[] for _ in range(len(column))]
        if len(data) < Q:
            return found
        starts = np.arange(len(data) - Q + 1)
        grams = Spans(_BYTE_NAMES[data]).name(starts, starts + Q)
        starts = np.flatnonzero(self.met[grams >> np.uint64(42)])
        place, entry = matches(self.seeds, grams[starts])
        at = starts[place]
        item, text = self.item[entry], np.searchsorted(edges, at, "right") - 1
        diagonal, spare = at - self.offset[entry], self.edits[item]
        # no more of the passage may lie outside the text than edits are allowed
        inside = (at + Q <= edges[text + 1]) & (diagonal >= edges[text] - spare) & (
            diagonal <= edges[text + 1] - np.diff(self.edges)[item] + spare)
        # a band has two neighbouring strips of diagonals, so bands overlap by half
        strip = (diagonal // self.band[item])[inside]
        item, text, entry = item[inside], text[inside], entry[inside]
        keys = (np.r_[text, text] * len(self.ids) + np.r_[item, item]) << 32 | (np.r_[strip, strip - 1] + 2**31)
        order = np.lexsort((np.r_[entry, entry], keys))
        keys, entry = keys[order], np.r_[entry, entry][order]
        once = np.ones(len(keys), bool)
        once[1:] = (keys[1:] != keys[:-1]) | (entry[1:] != entry[:-1])
        bands, seeds = np.unique(keys[once], return_counts=True)
        item, text = (bands >> 32) % len(self.ids), (bands >> 32) // len(self.ids)
        last: dict = {}
        for k in np.flatnonzero(seeds >= self.least_seeds[item]):
            i, t = int(item[k]), int(text[k])
            band = int(self.band[i])
            begin = int(bands[k] % 2**32 - 2**31) * band
            if self.shared(i, grams, begin, int(edges[t]), int(edges[t + 1]) - Q + 1) < self.least[i]:
                continue
            # a passage that lacks its beginning may start before the text does
            missing = max(0, int(edges[t]) - begin)
            edits, end = aligned(self.data[self.edges[i]:self.edges[i + 1]],
                                 np.r_[np.zeros(missing, np.uint8), data[begin + missing:edges[t + 1]]],
                                 2 * band + int(self.edits[i]), int(self.edits[i]))
            if edits > self.edits[i]:
                continue
            leak = {"item_id": self.ids[i], "edits": edits, "end": begin + end - int(edges[t])}
            before = last.get((t, i))
            if before and leak["end"] - before["end"] <= band:  # neighbouring bands found one place
                before.update(min(before, leak, key=lambda x: x["edits"]))
            else:
                found[t].append(leak)
                last[t, i] = leak
        return found


class Phrases:
    """Passages too short to share several q-grams. They are looked for as
    they are, where no word goes on before or after them."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [item for item, _ in items]
        data, edges = text_bytes(pa.array([text for _, text in items], pa.string()))
        names, size = Spans(_BYTE_NAMES[plain_bytes(data)]).name(edges[:-1], edges[1:]), np.diff(edges)
        self.of_size = {}
        for length in np.unique(size).tolist():
            item = np.flatnonzero(size == length)
            item = item[np.argsort(names[item], kind="stable")]
            self.of_size[length] = names[item], item

    def search(self, column: pa.Array) -> list[list[dict]]:
        data, edges = text_bytes(column)
        data, found = plain_bytes(data), [[] for _ in range(len(column))]
        in_word = _IN_WORD[data]
        apart = np.ones(len(data) + 1, bool)
        apart[1:-1] = ~(in_word[1:] & in_word[:-1])
        apart[edges] = True
        spans = Spans(_BYTE_NAMES[data])
        for length, (names, item) in self.of_size.items():
            at = np.flatnonzero(apart[:-length] & apart[length:])
            text = np.searchsorted(edges, at, "right") - 1
            at, text = at[at + length <= edges[text + 1]], text[at + length <= edges[text + 1]]
            for place, entry in zip(*matches(names, spans.name(at, at + length))):
                t = int(text[place])
                found[t].append({"item_id": self.ids[item[entry]], "edits": 0, "end": int(at[place] + length - edges[t])})
        return found


def benchmark_blocks(benchmark: DataFrame, least_bytes: int) -> Iterator[Passages | Phrases]:
    """The benchmark's items in blocks of bounded size. Nulls, items of fewer
    than ``least_bytes`` bytes and those without a letter or digit are left out."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(
        (F.octet_length("text") >= least_bytes) & F.col("text").rlike(r"[^\x00-/:-@\[-`{-\x7f]"))
    held: dict = {Passages: [], Phrases: []}
    size = dict.fromkeys(held, 0)
    for item, text in rows.toLocalIterator():
        kind = Passages if len(text.encode()) >= SHORTEST else Phrases
        held[kind].append((item, text))
        size[kind] += len(text)
        if size[kind] >= BLOCK_BYTES:
            yield kind(held[kind])
            held[kind], size[kind] = [], 0
    for kind, block in held.items():
        if block:
            yield kind(block)


def with_leaks(docs: DataFrame, benchmark: DataFrame, least_bytes: int = 1) -> DataFrame:
    """Add ``leaks``: which benchmark passages a document's text has.

    Each leak has the item_id, the edits (bytes inserted, left out or
    changed; at most a twentieth of the passage) and the byte where it ends.
    Case and kinds of white space don't matter. An item of under ``SHORTEST``
    bytes has to occur without edits and between words. The benchmark (item_id,
    text) is searched in blocks, several in one reading of the documents. Other
    columns are passed on, apart from one named leaks. A null text has none,
    and without a benchmark no text has any.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(FOUND))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("end", pa.int32())]))
    for n, passages in enumerate(benchmark_blocks(benchmark, least_bytes)):
        def searched(batches: Iterator[pa.RecordBatch], passages: Passages | Phrases = passages) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                new = passages.search(batch.column("text"))
                place = batch.schema.get_field_index("leaks")
                old = batch.column(place).to_pylist()
                yield batch.set_column(place, "leaks", pa.array([a + b for a, b in zip(old, new)], kind))

        if n and n % BLOCKS_AT_ONCE == 0:  # a task holds all blocks of a reading
            docs = stored(docs, "leaks")
        docs = docs.mapInArrow(searched, T.StructType(
            [*docs.schema.fields[:-1], T.StructField("leaks", T._parse_datatype_string(FOUND))]))
    return docs


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark passage found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


_PLAIN = LOWER.copy()
_PLAIN[list(SPACES)] = 32
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
