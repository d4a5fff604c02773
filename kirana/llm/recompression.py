"""Remove passages that an earlier document, or an earlier place of the same
document, already has.

Texts are compressed by rounds of joining neighbouring symbols, which treats
equal passages alike wherever they stand. Every window of words is filed
under the most telling symbol that it holds, its anchor; neighbouring
windows with one anchor form a run. Spark then compares runs instead of
windows: a run under an anchor that occurs once has no repeats, a run equal
to an earlier one repeats as a whole, and only runs that share an anchor but
differ at their ends are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.stored import stored
from kirana.llm.words import Spans, Words, mixed, slices
from kirana.sources.tables import read_table

ROUNDS = 3
PLACE_BITS = 28


def symbols(spans: Spans, edges: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Compress texts and return the places between the symbols left.

    In each round, neighbours join if they are equal (a run), or if the left
    one's name falls into one half of the alphabet and the right one's into
    the other (a pair). For each place, ``first`` and ``last`` bound the
    words that its existence depends on; ``loose`` marks places that also
    depend on where their text begins or ends.
    """
    places = np.arange(edges[-1] + 1)
    at_edge = np.zeros(len(places), bool)
    at_edge[edges] = True
    first, last, loose = places, places, np.zeros(len(places), bool)
    for k in range(rounds):
        names = spans.name(places[:-1], places[1:])
        half = mixed(names, k) >> np.uint64(63) == 0
        joined = np.zeros(len(places), bool)
        joined[1:-1] = (names[1:] == names[:-1]) | (half[:-1] & ~half[1:])
        keep = ~joined | at_edge
        around = np.pad(loose, 1)
        loose = at_edge | around[:-2] | around[2:]
        first = np.concatenate([first[:1], first[:-1]])
        last = np.concatenate([last[1:], last[-1:]])
        places, at_edge, first, last, loose = (
            x[keep] for x in (places, at_edge, first, last, loose))
    return places, first, last, loose


def window_runs(words: Words, window: int) -> dict[str, np.ndarray]:
    """All windows of ``window`` words, as runs of neighbours that share an
    anchor: the anchor, the name of all words of the run, the text's place
    in its column, the first window's start and the number of windows.

    A window's anchor is the longest symbol that the window's own words
    determine, so equal windows have equal anchors at equal places. A window
    that determines no symbol is its own anchor.
    """
    spans, edges = Spans(words.hashes), words.edges
    starts = words.windows(window)
    places, first, last, loose = symbols(spans, edges)
    names = spans.name(places[:-1], places[1:])
    # longest first, then by name; of equal ones the leftmost
    place = np.arange(len(names), dtype=np.uint64) % np.uint64(2**PLACE_BITS)
    rank = np.minimum(np.diff(places), 7).astype(np.uint64) << np.uint64(61)
    rank |= names >> np.uint64(3 + PLACE_BITS) << np.uint64(PLACE_BITS)
    rank |= np.uint64(2**PLACE_BITS - 1) - place
    rank[loose[:-1] | loose[1:]] = 0
    low = np.searchsorted(first[:-1], starts, "left")
    count = np.searchsorted(last[1:], starts + window, "right") - low
    best = np.zeros(len(starts), np.uint64)
    step = 1
    while step <= window:  # maxima over 1, 2, 4 ... symbols, two of which cover any range
        here = np.flatnonzero((count >= step) & (count < 2 * step))
        best[here] = np.maximum(rank[low[here]], rank[low[here] + count[here] - step])
        rank[:-step] = np.maximum(rank[:-step], rank[step:])
        step *= 2
    alone = best == 0
    new = np.ones(len(starts), bool)
    new[1:] = (best[1:] != best[:-1]) | alone[1:] | (np.diff(starts) != 1)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(starts)))
    at, alone = starts[begin], alone[begin]
    chosen = (2**PLACE_BITS - 1 - (best[begin] % np.uint64(2**PLACE_BITS)).astype(np.int64))
    chosen = np.where(alone, 0, chosen)
    content = spans.name(at, at + size + window - 1)
    text = np.searchsorted(edges, at, "right") - 1
    return {"anchor": np.where(alone, mixed(content), names[chosen]) if len(at) else content,
            "content": content, "text": text, "start": at - edges[text], "size": size}


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans of words (doc_id, start, end) that windows cover whose words
    also start earlier: in a document of smaller id, or further up."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = window_runs(Words(batch.column("text")), window)
            yield pa.RecordBatch.from_pydict({
                "anchor": found["anchor"].view(np.int64), "content": found["content"].view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(found["text"])),
                "start": found["start"].astype(np.int32), "size": found["size"].astype(np.int32)})

    every = docs.mapInArrow(
        runs, "anchor long, content long, doc_id long, start int, size int")
    # stored apart, so that Spark can split the join's hot anchors
    shared = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    met = stored(every.join(shared, "anchor"), "met-runs")
    place = F.struct("doc_id", "start")
    firsts = stored(met.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start", "size")).alias("first")), "first-runs")
    whole = stored(met.join(firsts, ["anchor", "content"]).where(
        place > F.struct("first.doc_id", "first.start")).select(
        "doc_id", "start", (F.col("start") + F.col("size") + window - 1).alias("end")), "repeated-runs")

    differing = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    unsettled = firsts.join(differing, "anchor").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "first.start", "first.size")).alias("runs"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            lists = batch.column("runs")
            run = lists.flatten()
            text = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
            size = np.asarray(run.field("size"), dtype=np.int64)
            begin = np.asarray(run.field("start"), dtype=np.int64)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start = np.repeat(begin, size) + step
            at = start + np.repeat(words.edges[text], size)
            ok = at + window <= len(words)
            name = Spans(words.hashes).name(at[ok], at[ok] + window)
            yield pa.RecordBatch.from_pydict({
                "anchor": np.repeat(np.asarray(run.field("anchor")), size)[ok],
                "name": name.view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(text, size)[ok])),
                "start": start[ok].astype(np.int32)})

    single = docs.join(unsettled, "doc_id").mapInArrow(
        windows, "anchor long, name long, doc_id long, start int")
    earliest = single.groupBy("anchor", "name").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    later = single.join(earliest.where("n > 1"), ["anchor", "name"]).where(
        place > F.col("first")).select("doc_id", "start", (F.col("start") + window).alias("end"))
    return whole.unionAll(stored(later, "repeated-windows"))


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut from each text the words that repeat an earlier passage.

    A passage is ``window`` consecutive words of one document; it is a
    repeat if the same words start earlier, in a document of smaller
    ``doc_id`` or further up in the same one. What is a repeat is judged on
    the texts as given, not on what is left of them.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per
    row doc_id, n_words, n_removed and kept, the remaining words joined by
    one space. A null text has no words. A document without an id is kept
    whole and not compared. Rows that repeat an id and its text count as
    one document; texts that share an id lose the same places.
    """
    docs = docs.select("doc_id", "text")
    if docs.schema["doc_id"].dataType != T.LongType():  # a needless cast would keep texts from being shuffled only once
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.where("doc_id is not null")
    spans = repeated_spans(texts, window).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    ends = np.array([(s["start"], s["end"]) for s in found.as_py()])
                    np.add.at(gone, np.minimum(ends[:, 0], len(words)), 1)
                    np.add.at(gone, np.minimum(ends[:, 1], len(words)), -1)
                    kept = [w for w, g in zip(words, np.cumsum(gone)) if not g]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": n_words, "n_removed": n_removed,
                "kept": pa.array(kept, pa.string())})

    nameless = docs.where("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return texts.join(spans, "doc_id", "left").unionAll(nameless).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeated passages of 20 words are
    cut: doc_id, n_words, n_removed and the SHA-256 of the kept words."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
