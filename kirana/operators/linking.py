"""Find what is connected, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """The lowest id (first_id) that each id in ``links`` (a, b) is connected to.

    Each round ties neighbours to the lowest id among them; the number of
    rounds grows with the logarithm of the longest chain. Ids that are linked
    to themselves only, or to nothing, are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = up.join(up.groupBy("a").agg(F.min("b").alias("least")), "a")
        links = down.select("a", F.col("least").alias("b")).unionAll(
            down.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("first_id"))
        before = now
