"""Mixing sources to target weights, with a limit on how often a source may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegap.llm.text import WORD, broadcast_if_small, text_of, words
from pricegap.session import shared_dir

# A source's documents are spread by hash over this many bins, so that only one of them has to
# be put in order.
BIN_BITS = 12


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources(source, source_size, weight)`` with ``target``, the words to take of each.

    All sizes together are shared out by weight. A source whose share exceeds ``max_epochs`` times
    its size gets just that, and the excess goes to the others by weight until no share is too
    large. Sources fill up in the order of limit over weight, so one pass in that order finds the
    common level at which it stops. Weights are positive.
    """
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    limited = sources.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = limited.withColumn("at", F.row_number().over(in_order)).withColumn("level", left / weights_left)
    open_at = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("at"))
    level = F.min_by(F.when(open_at.isNotNull(), F.col("level")), open_at).over(everywhere)
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * level, F.col("limit")))
    return levels.withColumn("target", target).select("source", "source_size", "weight", "target")


def ranked_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3 and so on to the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % 3 + 1)


def mix_sources(
    docs: DataFrame,
    weigh=ranked_weights,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: int = 3,
    seed: int = 11,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies``, ``part`` and ``taken``.

    ``weigh`` adds ``weight`` to a table of sources. Sizes are words. Each source is repeated whole
    as often as its target allows; the rest is drawn in the order of a seeded hash, and the
    document at the end of the draw gives only its first ``part`` words. So ``taken``, which is
    ``copies * size + part``, adds up to the target, and no document gives more than ``max_epochs``
    times its size. The same rows and seed give the same mix.

    A null source is a source. Null and empty texts have size 0 and give nothing. Equal rows are
    drawn together; at the end of the draw they share what is left. An empty table gives an empty
    result. Input columns named like a result are replaced.
    """
    shared_dir(docs.sparkSession)
    text = text_of(text_col)
    place = F.xxhash64(F.lit(seed), F.col(id_col), text)
    rows = docs.select(F.col(source_col).alias("source"), place.alias("place"), F.size(words(text)).cast("long").alias("size"))
    bin_of = F.shiftright("place", 64 - BIN_BITS)
    bins = rows.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("size")).checkpoint()

    sources = weigh(bins.groupBy("source").agg(F.sum("size").alias("source_size")))
    planned = water_fill(sources, max_epochs).withColumn("whole", F.round("target").cast("long"))
    planned = planned.withColumn("copies", F.expr("whole DIV greatest(source_size, 1)"))
    planned = planned.withColumn("rest", F.col("whole") - F.col("copies") * F.col("source_size")).drop("whole").checkpoint()

    by_bin = Window.partitionBy("source").orderBy("bin")
    summed = bins.withColumn("upto", F.sum("size").over(by_bin))
    ends_here = (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest"))
    left_here = F.col("rest") - F.col("upto") + F.col("size")
    wanted = planned.select(F.col("source").alias("bin_source"), "rest")
    last_bin = summed.join(wanted, F.col("source").eqNullSafe(F.col("bin_source"))).where(ends_here)
    last_bin = last_bin.select("bin_source", "bin", left_here.alias("rest")).checkpoint()

    in_last_bin = F.col("source").eqNullSafe(F.col("bin_source")) & (bin_of == F.col("bin"))
    in_bin = rows.join(broadcast_if_small(last_bin), in_last_bin)
    drawn = in_bin.groupBy("source", "place", "rest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    drawn = drawn.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("place")))
    ends = drawn.where(ends_here).select(
        F.col("source").alias("end_source"), F.col("place").alias("end"), F.floor(left_here / F.col("n")).alias("end_part")
    )
    plan = planned.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", F.col("copies").alias("whole"), "end", "end_part"
    ).checkpoint()

    results = ("size", "source_size", "target", "copies", "part", "taken")
    kept = docs.select(*[c for c in docs.columns if c not in results])
    mixed = kept.join(broadcast_if_small(plan), F.col(source_col).eqNullSafe(F.col("plan_source")))
    mixed = mixed.withColumn("size", F.size(words(text)).cast("long")).withColumn("place", place)
    return mixed.select(
        *kept.columns, "size", "source_size", "target",
        (F.col("whole") + F.coalesce((F.col("place") < F.col("end")).cast("long"), F.lit(0))).alias("copies"),
        F.when(F.col("place") == F.col("end"), F.col("end_part")).otherwise(0).alias("part"),
    ).withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    pattern = F.concat(F.lit(rf"^(?:[\x20\x09-\x0D]*+{WORD}+){{"), n.cast("string"), F.lit("}+"))
    return F.coalesce(F.regexp_substr(text, pattern), F.lit(""))


def repeat_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: a row for each copy that :func:`mix_sources` takes of a document.

    Documents without a word give nothing, so they have no row.
    """
    copies = F.sequence(F.lit(1), (F.col("copies") + (F.col("part") > 0).cast("int")).cast("int"))
    taken = mixed.where("taken > 0").withColumn("copy", F.explode(copies))
    cut = F.when(F.col("copy") > F.col("copies"), first_words(F.col(text_col), F.col("part"))).otherwise(F.col(text_col))
    return taken.withColumn(text_col, cut)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part")
