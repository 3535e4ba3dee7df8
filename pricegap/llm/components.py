"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links(a, b)``.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest
    neighbour, which turns each component into a star in about log(n) rounds. A round's links are
    checkpointed, so a lost executor costs at most one round. Only a count and a checksum reach
    the driver. Links to oneself and repeated links do no harm; nodes without a link are absent.
    """
    shared_dir(links.sparkSession)
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = ordered.where("a > b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        smaller = hung.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
