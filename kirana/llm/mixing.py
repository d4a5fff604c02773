"""Mix documents of several sources to target weights by repeating them.

How often a document occurs is drawn from a Poisson distribution whose mean
is its source's repetition rate. The draw depends only on the seed and the
document, so a rerun or a lost task gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir
from kirana.sources.tables import read_table

SMALL_SOURCES = 10_000


def tempered(count: Column) -> Column:
    """Weights that favour small sources mildly: the count to the power 0.7."""
    return F.pow(count, F.lit(0.7))


def repetition_rates(docs: DataFrame, weight: Column, epochs: float) -> DataFrame:
    """For each source its documents, weight, rate (the mean number of
    copies of a document) and ``chances``: the Poisson distribution function
    at 0, 1, 2 ... up to where it is 1. The mix has ``epochs`` times as many
    documents as the corpus; sources share them by weight."""
    counts = docs.groupBy("source").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
    total = counts.agg(F.sum("documents").alias("all_documents"), F.sum("weight").alias("all_weights"))
    share = F.try_divide("weight", "all_weights")
    rated = counts.join(F.broadcast(total)).withColumn(  # total is one row
        "rate", F.coalesce(share * F.col("all_documents") * epochs / F.col("documents"), F.lit(0.0)))

    @F.pandas_udf("array<double>")
    def chances(rates: pd.Series) -> pd.Series:
        return rates.map(distribution)

    return rated.select("source", "documents", "weight", "rate", chances("rate").alias("chances"))


def distribution(rate: float) -> list[float]:
    """P(copies <= k) for k = 0, 1, 2 ... until the rest is below 2**-53."""
    if rate <= 0:
        return [1.0]
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 40))
    log_p = -rate + np.cumsum(np.log(np.r_[1.0, np.full(len(k) - 1, rate) / k[1:]]))
    below = np.minimum(np.cumsum(np.exp(log_p)), 1.0)
    return below[:int(np.searchsorted(below, 1 - 2.0**-53)) + 1].tolist()


def mixed_to_weights(docs: DataFrame, weight: Column | None = None, epochs: float = 1.0,
                     seed: int = 0) -> DataFrame:
    """Repeat documents so that sources take part by weight, in random order.

    ``weight`` is an expression over ``source`` and ``documents`` (the
    source's count); a null or negative one counts as 0, which drops the
    source. Takes doc_id, text and source; all columns are passed on, and
    ``copy`` counts a document's copies from 0. A null source is a source
    like others. The draw hashes doc_id and text, so rows that repeat both
    get equal numbers of copies. If all weights are 0 the mix is empty.
    """
    weight = tempered(F.col("documents")) if weight is None else weight
    ensure_checkpoint_dir(docs.sparkSession)
    rates = repetition_rates(docs, weight, epochs).select(
        F.col("source").alias("of_source"), "chances").checkpoint()
    if rates.count() <= SMALL_SOURCES:  # else both sides are shuffled and large sources split
        rates = F.broadcast(rates)
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    # 53 bits of the hash, as a number from 0 up to 1
    drawn = F.shiftrightunsigned(key, 11) * F.lit(2.0**-53)
    rows = docs.select(F.struct(*docs.drop("copy").columns).alias("row"), key.alias("key"), drawn.alias("drawn"))
    return (rows.join(rates, F.col("row.source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.size(F.filter("chances", lambda below: below <= F.col("drawn"))))
            .where("copies > 0")
            .select("row", "key", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
            .orderBy(F.xxhash64("key", "copy"), "copy")
            .select("row.*", "copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus, shuffled and mixed to tempered weights."""
    return mixed_to_weights(read_table(spark, data_dir, "documents"))
