"""Benchmark decontamination: test items that stand inside longer documents.

An item is contained if a document has at least a given share of its five-word shingles. A MinHash
signature of a long document says little about a short item, so the sketches are the items': of an
item with n shingles, of which at most n - m may be missing, any n - m + 1 include one that a
containing document has. The index holds that many smallest hashes of each item, so sketches grow
with the size of the item, and only documents of at least m shingles are searched for it. No
contained item is missed; what the search finds is verified by comparing shingles themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegap.llm.text import broadcast_if_small, text_of, words
from pricegap.session import shared_dir

SHINGLE_WORDS = 5
MARKS = ".,;:!?\"()"


def _plain_words(text: Column) -> Column:
    """Lower-case words without punctuation marks."""
    return words(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), MARKS, F.lower(text)))


def _shingles(rows: DataFrame, w: str) -> DataFrame:
    """A row for each shingle of the word list ``w``: ``x``, a struct of its words; ``n``, their number."""
    n = F.size(w) - (SHINGLE_WORDS - 1)
    columns = [F.slice(w, F.lit(k + 1), F.greatest(n, F.lit(0))).alias(f"w{k}") for k in range(SHINGLE_WORDS)]
    return rows.select("*", n.alias("n"), F.explode(F.arrays_zip(*columns)).alias("x")).drop(w)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
) -> DataFrame:
    """``(id, item_id, n_shared, n_shingles, containment)`` for every item a document contains.

    ``items`` has ``item_id`` and ``text``. Case and punctuation don't count, repeated shingles
    count once. Rows of ``docs`` that share an id are one document. Items of fewer than five words,
    null and empty texts match nothing, and so do rows without an id. Empty tables give an empty
    result. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    item_words = items.where("item_id IS NOT NULL").select("item_id", _plain_words(text_of("text")).alias("w"))
    of_items = _shingles(item_words, "w").select("item_id", "x").distinct().withColumn("hash", F.xxhash64("x"))
    per_item = Window.partitionBy("item_id")
    n_shingles = F.count(F.lit(1)).over(per_item)
    sized = of_items.withColumn("n_shingles", n_shingles).withColumn("needed", F.ceil(F.col("n_shingles") * min_containment))
    sized = sized.withColumn("rank", F.row_number().over(per_item.orderBy("hash", "x"))).checkpoint()
    sketches = sized.where(F.col("rank") <= F.col("n_shingles") - F.col("needed") + 1).select("hash", "item_id", "needed")

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _plain_words(text_of(text_col)).alias("w"))
    hashed = _shingles(texts, "w").select("id", "n", F.xxhash64("x").alias("hash"))
    found = hashed.join(broadcast_if_small(sketches), "hash").where(F.col("n") >= F.col("needed"))
    candidates = found.select("id", "item_id").distinct().checkpoint()

    searched = texts.join(broadcast_if_small(candidates.select("id").distinct()), "id")
    shared = _shingles(searched, "w").select("id", "x").join(
        broadcast_if_small(sized.select("x", "item_id", "n_shingles", "needed")), "x"
    )
    counted = shared.distinct().groupBy("id", "item_id", "n_shingles", "needed").agg(F.count(F.lit(1)).alias("n_shared"))
    verified = counted.where(F.col("n_shared") >= F.col("needed")).join(candidates, ["id", "item_id"], "left_semi")
    return verified.select(
        F.col("id").alias(id_col), "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    )


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
