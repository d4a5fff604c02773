"""Find passwords, keys and tokens in texts, and blank them out.

Fixed patterns find values in the usual forms. Beyond these, a value that
stands where a credential belongs is a secret if it would take many guesses:
its cheapest reading as words, dates, repeats, keyboard walks and plain
characters tells how many.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.words import slices
from kirana.sources.tables import read_table

#: Kinds of spans in the order in which they are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Where a credential belongs: after its name and a sign or "is", after a
#: scheme of the Authorization header, and before the host of an address. A
#: value in quotes goes up to the closing one.
CONTEXT = re.compile(r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_\x20-]?key|credentials?)["']?
    (?:\x20*[:=]>?\x20*|\x20+is:?\x20+)|\b(?:bearer|basic)\x20+|://[^\s:/@]+:(?=[^\s/@]+@))
    (?:"(?P<double>[^\s"]{8,})"|'(?P<single>[^\s']{8,})'|["']?(?P<bare>[^\s"'<>@,;]{8,}))""", re.ASCII | re.IGNORECASE | re.VERBOSE)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "api", "credential", "bearer", "basic", "://")

KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d|\d{1,2}[-/.]\d{1,2}[-/.](?:\d\d){1,2}|(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]\d[01]\d(?:19|20)\d\d")
LOOKALIKES = str.maketrans("@4310$5!7", "aaeiossit")
LONGEST_PART = 24


class GuessCost:
    """Estimates how many guesses a value takes, as a power of ten.

    ``words`` are known words, the most common first. The value is cut into
    parts in the cheapest way; a part costs the logarithm of the number of
    parts of its kind that are at least as likely, and ``PER_PART`` for the
    choice of its kind and length. A repeat may have any length.
    """

    PER_PART = 0.7

    def __init__(self, words: list[str]):
        self.rank: dict[str, int] = {}
        for word in words:
            self.rank.setdefault(word, len(self.rank) + 1)
        at = {c: (x + y / 2, y) for y, row in enumerate(KEY_ROWS) for x, c in enumerate(row)}
        self.near = {(a, b) for a, (x, y) in at.items() for b, (u, v) in at.items()
                     if a != b and abs(x - u) <= 1 and abs(y - v) <= 1}

    def __call__(self, value: str, enough: float = math.inf) -> float:
        """The cost of ``value``, or of a beginning of it from which on no
        reading costs less than ``enough``."""
        best = [0.0] + [math.inf] * len(value)
        dates = {(m.start(), m.end()) for i in range(len(value)) if (m := DATE.match(value, i))}
        units: dict[str, float] = {}
        repeats: dict[tuple[int, int], list[tuple[float, int]]] = {}
        for end in range(1, len(value) + 1):
            # plain characters, one more of the part before or a part of their own
            best[end] = best[end - 1] + plain(value[end - 1]) + self.PER_PART * (end == 1)
            for start in range(max(0, end - LONGEST_PART), end - 1):
                cost = self.part(value[start:end], (start, end) in dates)
                best[end] = min(best[end], best[start] + cost + self.PER_PART)
            for size in range(1, min(LONGEST_PART, end // 2) + 1):
                unit = value[end - size:end]
                if unit != value[end - 2 * size:end - size] or (unit + unit).find(unit, 1) < size:
                    continue
                if unit not in units:
                    units[unit] = self(unit)
                # repeats that go on to here, the longest first, and a new one
                going = [(cost, times + 1) for cost, times in repeats.get((end - size, size), [])]
                held, least = [], math.inf
                for cost, times in [*going, (best[end - 2 * size] + units[unit] + self.PER_PART, 2)]:
                    # a shorter one that costs no less now never will
                    if cost + math.log10(times) < least:
                        held.append((cost, times))
                        least = cost + math.log10(times)
                        if size * times > 2:
                            best[end] = min(best[end], least)
                repeats[end, size] = held
            # each reading has a cut among the last places, and costs at least what it does there
            if (least := min(best[max(0, end - LONGEST_PART + 1):end + 1])) >= enough:
                return least
        return best[-1]

    def part(self, part: str, is_date: bool) -> float:
        """The cost of one part as a word, date or keyboard walk."""
        cost, lower = math.inf, part.lower()
        plain_word = lower.translate(LOOKALIKES)
        for word, more in ((lower, 0.0), (plain_word, 1.0)):
            if word in self.rank:
                spelled = 0.0 if part == lower else 0.3 if part in (part.capitalize(), part.upper()) else 1.5
                cost = min(cost, math.log10(self.rank[word]) + more + spelled)
        if is_date:
            cost = min(cost, math.log10(365 * 100 if len(part) > 4 else 100))
        if len(part) >= 3 and all(pair in self.near for pair in zip(lower, lower[1:])):
            cost = min(cost, math.log10(len(KEY_ROWS) * 12) + 0.35 * (len(part) - 1))
        return cost


def plain(char: str) -> float:
    """The power of ten of the characters that are as likely as this one."""
    return math.log10(26 if char.isalpha() else 10 if char.isdigit() else 33)


def public_words(vocabulary: str | None = None) -> list[str]:
    """Whole words of a public tokenizer's vocabulary, the most common first.
    ``vocabulary`` is the file; by default the lower-case word vocabulary in
    the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    return [w.removesuffix("</w>") for w in sorted(ids, key=ids.get)
            if w.endswith("</w>") and len(w) > 5 and w[:-4].isalpha()]


def find_secrets(text: str, cost: GuessCost, least_cost: float) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in order of start, then kind."""
    lower = text.lower()
    found = [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(word in lower for word in CONTEXT_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        held = list(found)
        for m in CONTEXT.finditer(text):
            kind = m.lastgroup
            start, end = m.start(kind), m.start(kind) + len(m[kind].rstrip(".!?:)") if kind == "bare" else m[kind])
            if not any(a <= start and end <= b for _, a, b in held) and cost(text[start:end], least_cost) >= least_cost:
                found.append(("guess", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _searched(docs: DataFrame, column: T.StructField, kind: pa.DataType, make: Callable[[str, list], object],
              least_cost: float, vocabulary: str | None) -> DataFrame:
    """Add a column with what ``make`` makes of each text and its secrets."""
    cost = GuessCost(public_words(vocabulary))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = (t.as_py() or "" for t in batch.column("text"))
            made = [make(text, find_secrets(text, cost, least_cost)) for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, kind)], [*batch.schema.names, column.name])

    return docs.mapInArrow(searched, T.StructType([*docs.schema.fields, column]))


def with_secrets(docs: DataFrame, least_cost: float = 10.0, vocabulary: str | None = None) -> DataFrame:
    """Add ``secrets``, the spans of secrets in ``text``: kind, start and end
    in characters, the end exclusive.

    A value in a credential's place counts if guessing it takes 10 to the
    power ``least_cost`` tries. Other columns are passed on, apart from one
    named secrets. A null or empty text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    column = T.StructField("secrets", T._parse_datatype_string("array<struct<kind string, start int, end int>>"))
    return _searched(docs.drop("secrets"), column, kind, lambda _, found: [
        dict(zip(("kind", "start", "end"), x)) for x in found], least_cost, vocabulary)


def blanked(text: str, found: list[tuple[str, int, int]], mark: str) -> str | None:
    """The text with ``mark`` in the place of each secret, or of several that
    overlap; None if it has none."""
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if found else None


def without_secrets(docs: DataFrame, mark: str = "[secret]", least_cost: float = 10.0, vocabulary: str | None = None) -> DataFrame:
    """Put ``mark`` in the place of each secret, or of several that overlap,
    and correct ``n_chars`` where there is one. All else stays as it is,
    apart from a column named secrets, which is left out."""
    docs = docs.drop("secrets")
    changed = _searched(docs, T.StructField("secrets", T.StringType()), pa.string(),
                        lambda text, found: blanked(text, found, mark), least_cost, vocabulary)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("secrets").isNotNull(), F.length("secrets")).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed.withColumn("text", F.coalesce("secrets", "text")).select(docs.columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: how many of each fixed pattern, a digest of
    their places, and the places of all."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    by_pattern = F.filter("secrets", lambda x: x["kind"] != "guess")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
