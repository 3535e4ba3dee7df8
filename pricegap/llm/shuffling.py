"""Global shuffle of a corpus into shards of equal row counts, in two passes.

The first pass scatters the records over buckets that fit into a task's memory; a seeded hash
decides, so every bucket is a uniform sample of the corpus. The second pass gives each bucket a
Fisher-Yates shuffle of its own and writes it. The buckets one after another are then the shuffled
corpus, which is cut into shards. No task ever holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm.text import text_of
from pricegap.session import new_workspace

# The table of bucket sizes is sent to all tasks; this bounds it to some 50 MB.
MOST_BUCKETS = 1 << 21


def record_bytes(text: Column) -> Column:
    """What a record takes in a shard: its text in UTF-8, and 8 bytes for its id."""
    return F.octet_length(text).cast("long") + 8


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 42,
    bucket_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` in random order: every row with its ``shard`` and its ``slot`` there, both from 0.

    Row counts of the shards differ by one at most, and the slots of a shard have no gaps. The
    shuffled rows are written to the shared folder once and read from there, so a lost executor
    changes nothing. The same files read with the same settings and seed give the same shuffle.

    Rows are scattered by id, text and the input partition they come from; rows that repeat, with
    or without an id, thus spread over the buckets too. A bucket holds about ``bucket_bytes`` of
    text, and more only if it has a longer text or the corpus exceeds two million buckets. Null
    and empty texts are rows like any other. An empty table gives an empty result; with fewer rows
    than shards some shards stay empty. Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    text = text_of(text_col)
    total = docs.agg(F.sum(record_bytes(text))).first()[0] or 0
    n_buckets = min(MOST_BUCKETS, 1 + total // bucket_bytes)
    # A fixed number of partitions, which Spark doesn't change while the query runs, keeps the
    # shuffles repeatable: each draws on the seed and on the number of its partition.
    n_partitions = min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    place = F.xxhash64(F.lit(seed), id_col, text, F.spark_partition_id())
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    scattered = docs.select(
        F.pmod(place, F.lit(n_buckets)).alias("bucket"), place.alias("place"), F.struct(*kept).alias("record")
    )
    buckets = (
        scattered.repartition(n_partitions, "bucket")
        .sortWithinPartitions("bucket", "place")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .sortWithinPartitions("bucket")
    )
    shuffled = buckets.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    path = new_workspace(spark, "shuffled") + "/buckets"
    shuffled.write.parquet(path)

    rows = spark.read.parquet(path)
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    ends = spark.sql("SELECT bucket, n, sum(n) OVER (ORDER BY bucket) AS upto, sum(n) OVER () AS n_rows FROM {c}", c=counts)
    starts = ends.select("bucket", (F.col("upto") - F.col("n")).alias("start"), "n_rows")
    at = F.col("start") + F.col("at")
    # The last shard that starts at or before this place in the shuffled corpus.
    shard = F.expr(f"((start + at + 1) * {int(n_shards)} - 1) div n_rows")
    placed = rows.join(F.broadcast(starts), "bucket").select("record", at.alias("at"), "n_rows", shard.alias("shard"))
    slot = F.expr(f"at - (shard * n_rows) div {int(n_shards)}")
    columns = [F.col("record")[c].alias(c) for c in kept]
    return placed.select(*columns, F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> None:
    """Shuffle ``docs`` and write them to ``path``, a new folder, as Parquet: one subfolder a shard.

    Takes the options of :func:`shuffle_into_shards`. The rows of each file are in the order of
    their slots. Every bucket lies in one shard or in a few neighbouring ones, so writing needs no
    further shuffle.
    """
    rows = shuffle_into_shards(docs, n_shards, **options)
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffled corpus of 24 shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = text_of("text")
    return shuffle_into_shards(docs, n_shards=24).select(
        "doc_id",
        record_bytes(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
