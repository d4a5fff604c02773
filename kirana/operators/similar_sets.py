"""Find all pairs of similar sets of words without comparing all pairs.

Two sets are similar if the words that both have are at least a given share
of all their different words. For two given sizes this asks for a number of
common words. If the words of each set stand in one order, rare ones first,
then two sets with ``need`` common words share ``few`` words among the first
``size - need + few`` of each. So sets meet only where they have ``few`` rare
words in common and sizes that fit, never because of one common word.

In a family of long sets that share most words, nearly all would still meet.
So each set carries a number in which each word flips one bit. Words that two
sets share cancel out between their numbers, so these differ in no more bits
than the sets do in words. Sets whose numbers differ too much to be similar are
left out where they meet, before their words are fetched.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a meeting place, if that makes no more than so many places for a set.
FEW, MOST_PLACES = 4, 200
#: If all needed words make no more places than this, sets meet by all of them,
#: and only similar ones meet.
EXACT_PLACES = 20
#: Words are put in order by how often words of their kind occur, of so many
#: kinds. Any order gives all pairs; this one needs no join.
WORD_KINDS = 1 << 16
#: Sets placed at a time.
PLACED = 500


def common_needed(one: int, other: int, share: Fraction) -> int:
    """How many common words make sets of these sizes similar."""
    return math.ceil(share * (one + other) / (1 + share))


def meeting_places(words: list, share: Fraction) -> Iterator[tuple[int, int, tuple]]:
    """Where a set of words, rare ones first, meets similar ones that aren't
    equal to it: its own size, the other's size, and words."""
    size = len(words)
    for other in range(math.ceil(share * size), math.floor(size / share) + 1):
        need = common_needed(size, other, share)
        if need > min(size, other) or need == size == other:
            continue
        # both sets choose by the larger one, so that they choose alike
        spare = max(size, other) - need
        few = need if math.comb(spare + need, need) <= EXACT_PLACES else next(
            (k for k in range(min(FEW, need), 1, -1) if math.comb(spare + k, k) <= MOST_PLACES), 1)
        for chosen in itertools.combinations(words[:size - need + few], few):
            yield size, other, chosen


def sets_that_meet(sets: DataFrame, share: Fraction) -> DataFrame:
    """Pairs (one, other) of ids, each once, with all similar sets among them."""
    kind = F.pmod(F.xxhash64("word"), F.lit(WORD_KINDS))
    often = np.zeros(WORD_KINDS, np.int64)
    for k, n in sets.select(F.explode("words").alias("word")).groupBy(kind).count().collect():
        often[k] = n

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f[a:a + PLACED] for f in frames for a in range(0, len(f), PLACED)):
            rows = [(key, bits, size, other, "\0".join(chosen))
                    for key, words, kinds, bits in zip(frame["id"], frame["words"], frame["kinds"], frame["bits"])
                    for size, other, chosen in meeting_places([w for _, w in sorted(zip(often[kinds].tolist(), words))], share)]
            yield pd.DataFrame(rows, columns=["id", "bits", "size", "size_met", "place"])

    kinds = F.transform("words", lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_KINDS)))
    bits = F.aggregate("kinds", F.lit(0).cast("long"), lambda bits, kind: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), (kind % 64).cast("int"))))
    places = sets.select("id", "words", kinds.alias("kinds")).withColumn("bits", bits).mapInPandas(
        placed, "id long, bits long, size int, size_met int, place string")
    places = places.select("id", "bits", "size", "size_met", F.xxhash64("place").alias("place"))
    smaller = places.where("size <= size_met").toDF("one", "one_bits", "low", "high", "place")
    larger = places.where("size >= size_met").toDF("other", "other_bits", "high", "low", "place")
    # no more than the words that only one of the two has, of which similar sets have few
    differ = F.bit_count(F.col("one_bits").bitwiseXOR(F.col("other_bits")))
    close = differ * (share.denominator + share.numerator) <= (F.col("low") + F.col("high")) * (share.denominator - share.numerator)
    return (smaller.join(larger, ["place", "low", "high"]).where("low < high or one < other").where(close)
            .select("one", "other").distinct())


def similar_sets(sets: DataFrame, share: Fraction) -> DataFrame:
    """All pairs (one, other) of ids whose words are similar but not equal;
    each pair occurs in both directions.

    ``sets`` has an id and words, an array without repeats and nulls. No two
    sets may be equal; group equal ones first.
    """
    met = sets_that_meet(sets, share)
    common = F.size(F.array_intersect("words", "other_words"))
    either = F.size("words") + F.size("other_words") - common
    pairs = (met.join(sets.select(F.col("id").alias("one"), "words"), "one")
             .join(sets.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
             .where(common * share.denominator >= either * share.numerator).select("one", "other"))
    return pairs.select(F.explode(F.array(F.struct("one", "other"), F.struct(
        F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair")).select("pair.*")
