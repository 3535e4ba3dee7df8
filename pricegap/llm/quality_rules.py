"""Quality rules: countable faults of a text, and how much it reads like trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm.ngram_ratio import bucket, bucket_counts, log_ratios, trusted_ids
from pricegap.llm.text import WORD, count_characters, let, text_of, words

N_BUCKETS = 1 << 14
SYMBOLS = "#*$%&|<>"


def _joined(hashes: Column, distance: int) -> Column:
    """Each hash combined with the one ``distance`` places on: hashes of windows twice as long."""
    later = F.slice(hashes, F.lit(1 + distance), F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _covered_by_repeats(windows: Column, length: int) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` holds their hashes."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def covered(s: Column) -> Column:
        def if_repeated(x: Column, i: Column) -> Column:
            like_next = F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
            like_last = F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            return F.when(like_next | like_last, x["at"])

        places = F.array_sort(F.array_compact(F.transform(s, if_repeated)))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, at: F.struct(
                (at + length).alias("end"), (acc["n"] + at + length - F.greatest(acc["end"], at)).alias("n")
            ),
            lambda acc: acc["n"],
        )

    return let(placed, covered)


def _repeated_words(word_hashes: Column, pair_hashes: Column) -> Column:
    """How many words lie in a window of eight words that the text holds twice or more."""
    n_windows = F.size(word_hashes) - 7

    def among_eights(eights: Column) -> Column:
        none = F.size(F.array_distinct(eights)) == F.size(eights)
        return F.when(none, F.lit(0)).otherwise(_covered_by_repeats(eights, 8))

    def among_fours(fours: Column) -> Column:
        none = F.size(F.array_distinct(fours)) == F.size(fours)
        return F.when(none, F.lit(0)).otherwise(let(F.slice(_joined(fours, 4), F.lit(1), n_windows), among_eights))

    return F.when(n_windows < 2, F.lit(0)).otherwise(let(_joined(pair_hashes, 2), among_fours))


def _corpus_ngrams(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The bucket of every word and word pair of the corpus, marked where the text is trusted."""
    rows = docs.select(F.col(id_col).alias("trusted_id"), words(text_of(text_col)).alias("w"))
    rows = rows.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "trusted_id", "left")
    following = F.slice("w", F.lit(2), F.greatest(F.size("w"), F.lit(1)))
    pairs = rows.select("trusted", F.explode(F.arrays_zip(F.col("w").alias("a"), following.alias("b"))).alias("x"))
    hashed = pairs.select("trusted", F.xxhash64("x.a").alias("a"), F.when(F.col("x.b").isNotNull(), F.xxhash64("x.b")).alias("b"))
    both = F.array(bucket(F.col("a"), N_BUCKETS), bucket(F.xxhash64("a", "b"), N_BUCKETS))
    return hashed.select("trusted", F.explode(both).alias("bucket"))


def _measures(text: Column, ratios: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_hashes(w: Column, h: Column, h2: Column) -> Column:
        def total(hashes: Column) -> Column:
            return F.aggregate(hashes, F.lit(0.0), lambda t, x: t + F.get(ratios, bucket(x, N_BUCKETS)))

        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(h, h2).cast("long").alias("n_repeat_words"),
            ((total(h) + total(h2)) / F.greatest(2 * F.size(h), F.lit(1))).alias("ratio"),
        )

    return let(
        words(text),
        lambda w: let(
            F.transform(w, lambda x: F.xxhash64(x)), lambda h: let(_joined(h, 1), lambda h2: of_hashes(w, h, h2))
        ),
    )


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_pct: int = 30,
    min_ratio: float = -0.03,
) -> DataFrame:
    """The id, measures, ``ratio``, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``ratio`` is the log-likelihood ratio of the text's words and word pairs under trusted text
    and under the whole corpus, both as hashed multinomials, divided by the number of n-grams.
    ``trusted`` lists a bounded number of ids in ``trusted_id``. A text fails the base rules if it
    has fewer than ``min_words`` words, or over ``max_repeat_pct`` percent of them in passages of
    eight words that it repeats. It is kept if it passes them and its ratio is at least
    ``min_ratio``: ordinary texts lie around 0, and the margin leaves room for their spread.

    A null text counts as empty: all measures 0, not kept. Repeated rows get equal results. With
    no trusted text every ratio is 0. An empty table gives an empty result. Other columns of
    ``docs`` are neither read nor returned, so their names don't matter.
    """
    ratios = log_ratios(bucket_counts(_corpus_ngrams(docs, trusted, id_col, text_col)), N_BUCKETS)
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).withColumn("ratios", ratios)
    measured = rows.select("id", _measures(F.col("text"), F.col("ratios")).alias("m")).select("id", "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio))
    return judged.withColumnRenamed("id", id_col)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    trusted = trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"), trusted)
