"""Quality classifier by importance resampling.

Two generative models are learned: one of trusted text, one of the whole corpus. A document's
importance weight is how much likelier the first makes it than the second, and a sample without
replacement in proportion to the weights is the corpus with the share of each kind of text that
trusted text has. Adding Gumbel noise to the log weights and taking the k largest draws it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm.ngram_ratio import bucket, bucket_counts, log_ratios, trusted_ids
from pricegap.llm.text import let, text_of, words
from pricegap.session import shared_dir

WORD_BUCKETS = 1 << 20
# Most pairs are rare, and what single texts show of them is chance; so many share a bucket.
PAIR_BUCKETS = 1 << 12


def _hashes(text: Column) -> Column:
    """Hashes of the text's words in lower case, in order."""
    return F.transform(words(F.lower(text)), lambda x: F.xxhash64(x))


def _word_bucket(hashed: Column) -> Column:
    return bucket(hashed, WORD_BUCKETS)


def _pair_bucket(a: Column, b: Column) -> Column:
    return bucket(F.xxhash64(a, b), PAIR_BUCKETS) + WORD_BUCKETS


def _following(hashes: Column) -> Column:
    return F.slice(hashes, F.lit(2), F.greatest(F.size(hashes) - 1, F.lit(0)))


def log_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``, the text's log importance weight.

    The models count words and pairs of neighbouring words in hashed buckets; a text's weight is the
    sum of the log ratios of all its words and pairs. Empty and null texts weigh 0. An input column
    named ``log_weight`` is replaced.
    """
    rows = docs.select(F.col(id_col).alias("trusted_id"), _hashes(text_of(text_col)).alias("h"))
    rows = rows.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "trusted_id", "left")
    neighbours = F.arrays_zip(F.col("h").alias("a"), _following(F.col("h")).alias("b"))
    seen = rows.select("trusted", F.explode(neighbours).alias("x"))
    pair = F.when(F.col("x.b").isNotNull(), _pair_bucket(F.col("x.a"), F.col("x.b")))
    seen = seen.select("trusted", F.explode(F.array(_word_bucket(F.col("x.a")), pair)).alias("bucket"))
    ratios = log_ratios(bucket_counts(seen.where("bucket IS NOT NULL")), WORD_BUCKETS + PAIR_BUCKETS)

    def weight(h: Column, r: Column) -> Column:
        def ratio(a: Column, b: Column) -> Column:
            """Of a word and, unless it is the last, of the pair it begins."""
            of_pair = F.when(b.isNotNull(), F.get(r, _pair_bucket(a, b))).otherwise(F.lit(0.0))
            return F.get(r, _word_bucket(a)) + of_pair

        return F.aggregate(F.zip_with(h, _following(h), ratio), F.lit(0.0), lambda t, x: t + x)

    # Used just once, the ratios' column is merged into the weight's expression; otherwise Spark would
    # copy all ratios into every row.
    name = f"ratios_{uuid.uuid4().hex}"
    weighed = let(F.col(name), lambda r: let(_hashes(text_of(text_col)), lambda h: weight(h, r)))
    return docs.drop("log_weight").withColumn(name, ratios).withColumn("log_weight", weighed).drop(name)


def gumbel_noise(*columns: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the columns' values and the seed alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting in ever narrower ranges; nothing is sorted."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    wanted, n_parts = k, 1024
    while high > low:
        width = (high - low) / n_parts
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(n_parts - 1))
        inside = values.where(F.col(column).between(low, high)).groupBy(part.alias("part"))
        found = inside.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r["part"]):
            if wanted <= row["n"]:
                break
            wanted -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def resample(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_log_weight: float = -2.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` and ``kept``: a Gumbel top-k sample by weight.

    k is the number of documents whose log weight is at least ``min_log_weight``, so the sample is
    as large as the part of the corpus that trusted text accounts for. Equal rows share one key
    and are kept or rejected together. A table without rows stays empty; without trusted text all
    documents are kept. Input columns named like a result are replaced.
    """
    weighed = log_weights(docs, trusted, id_col, text_col)
    noise = gumbel_noise(F.col(id_col), text_of(text_col), seed=seed)
    keyed = weighed.withColumn("sample_key", F.col("log_weight") + noise)
    shared_dir(docs.sparkSession)
    keys = keyed.select("log_weight", "sample_key").checkpoint()
    k = keys.where(F.col("log_weight") >= min_log_weight).count()
    cutoff = kth_largest(keys, "sample_key", k) if k else float("inf")
    return keyed.withColumn("kept", F.col("sample_key") >= cutoff)


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance weight and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    trusted = trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return resample(docs, trusted).drop("text")
