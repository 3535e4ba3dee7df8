"""Hashed n-gram models of a trusted text collection and of the whole corpus.

Both models are multinomials over a fixed number of hash buckets, so their size does not grow
with the corpus. What the operators use is the log ratio of the two per bucket, as one array
that every task gets with its plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.session import shared_dir


def trusted_ids(labels: DataFrame, max_trusted: int = 200_000) -> DataFrame:
    """``trusted_id`` of documents labelled good and not toxic: at most ``max_trusted``, by hash."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    ids = good.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    return ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted)


def bucket_counts(seen: DataFrame, *more: Column) -> DataFrame:
    """``bucket``, ``n_all`` and ``n_trusted``, checkpointed, from a row for each n-gram of the corpus.

    ``seen`` has the n-gram's ``bucket``, and ``trusted``, not null where it stands in a trusted
    text. ``more`` are further sums for each bucket.
    """
    shared_dir(seen.sparkSession)
    n_all, n_trusted = F.count(F.lit(1)).alias("n_all"), F.count("trusted").alias("n_trusted")
    return seen.groupBy("bucket").agg(n_all, n_trusted, *more).checkpoint()


def log_ratio(n_trusted: Column, n_all: Column, share: float, smoothing: float = 5.0) -> Column:
    """Log of a trusted count over the count expected if trusted text were like all text.

    ``smoothing`` is added to both, so what was hardly seen says nothing.
    """
    return F.log((n_trusted + smoothing) / (n_all * share + smoothing)) if share else F.lit(0.0)


def log_ratios(counts: DataFrame, n_buckets: int) -> Column:
    """The log ratio of every bucket, as one array; all 0 without rows or without trusted text."""
    all_rows, trusted_rows = counts.agg(F.sum("n_all"), F.sum("n_trusted")).first()
    share = (trusted_rows or 0) / (all_rows or 1)
    every = counts.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    ratio = F.coalesce(log_ratio(F.col("n_trusted"), F.col("n_all"), share), F.lit(0.0)).alias("ratio")
    dense = every.join(counts, "bucket", "left").select("bucket", F.shiftright("bucket", 10).alias("block"), ratio)
    blocks = dense.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))).alias("b"))
    in_order = F.sort_array(F.collect_list(F.struct("block", F.col("b.ratio").alias("ratios"))))
    return blocks.agg(F.flatten(in_order.getField("ratios")).alias("ratios")).checkpoint().scalar()


def bucket(hashed: Column, n_buckets: int) -> Column:
    """Bucket number of a 64-bit hash; ``n_buckets`` is a power of two."""
    return hashed.bitwiseAND(F.lit(n_buckets - 1)).cast("int")
