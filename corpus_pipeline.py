"""From crawled documents to a training corpus, in five stages.

Each stage takes what the one before it kept, and returns documents with the same columns; the
last one returns the mixed corpus, with a row for each copy of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm.decontaminate import contained_items
from pricegap.llm.importance import resample
from pricegap.llm.line_dedup import remove_repeated_passages
from pricegap.llm.mixing import mix_sources, repeat_documents
from pricegap.llm.ngram_ratio import trusted_ids
from pricegap.llm.simhash import near_duplicates
from pricegap.llm.text import broadcast_if_small
from pricegap.session import new_workspace


def keep_trusted_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier samples."""
    judged = resample(docs, trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judged.where("kept").select(docs.columns)


# A text that keeps less than this part of itself is a near copy of what other documents hold.
LEAST_OWN_TEXT = 0.2


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with hardly anything else go.

    Of a near copy the cut would leave the sentences that were changed, which make no text.
    """
    size = F.length("text")
    # The other columns travel as one, so that none can clash with the size.
    others = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select("doc_id", "text", others.alias("doc"), size.alias("size"))
    cut = remove_repeated_passages(rows).where((F.col("n_removed_lines") == 0) | (size > LEAST_OWN_TEXT * F.col("size")))
    changed = {"text": F.col("text"), "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[(changed[c] if c in changed else F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates one row: that with the smallest id, if any row has one."""
    # Rows without an id, or with the same one, are told apart by their text.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("row_key", key)
    groups = near_duplicates(keyed, id_col="row_key").select(
        F.col("row_key").alias("key"), (F.col("row_key") == F.col("component_id")).alias("first")
    )
    counted = groups.groupBy("key").agg(F.bool_and("first").alias("first"), F.count(F.lit(1)).alias("n"))
    special = counted.where("NOT first OR n > 1").select("key", "first").checkpoint()
    keyed = docs.withColumn("key", key)
    single = keyed.join(broadcast_if_small(special.select("key")), "key", "left_anti").select(docs.columns)
    # Rows that are equal in id and text share a key; only these are gathered.
    repeated = keyed.join(broadcast_if_small(special.where("first").select("key")), "key", "left_semi")
    once = repeated.groupBy("key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return single.unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(broadcast_if_small(found.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus at its target weights: a row for each copy taken of a document."""
    return repeat_documents(mix_sources(docs)).select(*docs.columns, "copy")


STAGES = [
    ("quality classifier", keep_trusted_kind),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
