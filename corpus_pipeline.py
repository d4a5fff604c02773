"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept and returns them
in the same form; its result is written out before the next stage begins, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.leaks import SHORTEST, with_leaks
from kirana.llm.mixing import mixed_to_weights
from kirana.llm.near_copies import near_copy_groups
from kirana.llm.quality import with_verdicts
from kirana.llm.secrets import without_secrets
from kirana.llm.stored import stored
from kirana.session import work_dir
from kirana.sources.tables import read_table


def with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply ``stage`` such that columns it adds can't replace any of the
    documents' own. It sees the ``used`` columns by their names."""
    names = {c: c if c in used else f"own column {k}" for k, c in enumerate(docs.columns)}
    done = stage(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return done.select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts are among them."""
    return with_own_columns(docs, lambda own: with_verdicts(own).where("kept"), "doc_id", "text", "lang")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id.

    Rows with the same id and text are one document, of which one row is
    kept. Different texts under one id are different documents. A document
    without an id takes part too, and gives way to one with an id.
    """
    # documents without an id of their own go by id and text, behind all usual ids
    by_text = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), by_text).alias("id"), by_text.alias("by_text"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if not keyed.groupBy("id").count().where("count > 1").isEmpty():
        first = keyed.groupBy("id").agg(F.min("by_text").alias("first"))
        apart = keyed.join(first, "id").withColumn("id", F.when(F.col("by_text") == F.col("first"), F.col("id")).otherwise(F.col("by_text")))
        keyed = stored(apart.groupBy("id").agg(F.min_by("row", F.xxhash64("row")).alias("row")), "documents")
    groups = near_copy_groups(keyed.select(F.col("id").alias("doc_id"), "row.text"))
    return keyed.join(groups.where("doc_id = group_id"), F.col("id") == F.col("doc_id"), "left_semi").select("row.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Items of under
    ``SHORTEST`` bytes are no evidence, as they occur in any text."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_own_columns(docs, lambda own: with_leaks(own, benchmark, SHORTEST).where("size(leaks) = 0"), "text")


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of passwords, keys and tokens."""
    return with_own_columns(docs, without_secrets, "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents by their source's weight, in random order."""
    return mixed_to_weights(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_texts),
    ("secrets", blank_out_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    base = work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
