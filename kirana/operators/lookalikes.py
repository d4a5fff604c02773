"""Products that are listed again under another id in nearly the same words."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.similar_sets import similar_sets
from kirana.session import ensure_checkpoint_dir

ALIKE = Fraction(4, 5)


def first_titles(listings: DataFrame) -> DataFrame:
    """One title for each product: that of its first row with one."""
    titled = listings.where("product_id is not null and title is not null")
    return titled.groupBy("product_id").agg(F.min_by("title", "row_no").alias("title"))


def lookalikes(listings: DataFrame, alike: Fraction = ALIKE) -> DataFrame:
    """Each product that is like another one, with the number of those
    (lookalikes) and the lowest id among them (first_id).

    Two products are alike if the words that both titles have are at least
    the share ``alike`` of all different words of the two. Case, order and
    repeats of words don't matter. Products with the same words are one group
    here, so a title that thousands of products share is compared once.
    """
    ensure_checkpoint_dir(listings.sparkSession)
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("title"), " "), lambda x: x != "")))
    products = first_titles(listings).withColumn("words", words).where(F.size("words") > 0).checkpoint()
    groups = products.groupBy("words").agg(F.min("product_id").alias("id"), F.count("*").alias("members")).checkpoint()
    others = similar_sets(groups.select("id", "words"), alike).join(
        groups.select(F.col("id").alias("other"), "members"), "other").groupBy(F.col("one").alias("id")).agg(
        F.sum("members").alias("near"), F.min("other").alias("near_id"))
    grouped = products.join(groups, "words").select("product_id", "title", "id", "members")
    second = grouped.where("product_id != id").groupBy("id").agg(F.min("product_id").alias("second"))
    # the lowest id of its own group that isn't its own
    own = F.when(F.col("product_id") != F.col("id"), F.col("id")).otherwise(F.col("second"))
    return (grouped.join(second, "id", "left").join(others, "id", "left")
            .withColumn("lookalikes", F.col("members") - 1 + F.coalesce("near", F.lit(0))).where("lookalikes > 0")
            .select("product_id", "title", "lookalikes", F.least(own, "near_id").alias("first_id")))
