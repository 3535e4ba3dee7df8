"""What each filter of a chain really removes, in every order of the chain.

A document that fails some filters survives every chain that leaves those out. Its row of the truth
table, one bit for each subset of the filters, is a word of 32 bits. How often each bit is set tells
how many documents survive each subset, and all figures of all orders follow from these counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegap._workers import ship_code
from pricegap.llm.text import let, text_of, words

MOST_FILTERS = 5
# The columns that filter_failures adds.
FILTERS = ("short", "repetitive", "shouting", "symbols", "copy")


def survival_word(failed: int, n_filters: int) -> int:
    """Bit s is set if a document that fails the filters ``failed`` survives the subset s."""
    return sum(1 << s for s in range(1 << n_filters) if not s & failed)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How often each of the 32 bits is set in an array of 32-bit words.

    Carry-save adders turn three words into two, their sum and their carries, for all bits at once;
    the carries count double. Only what is left in the end is looked at bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * n :]])
        for word in words:
            counts += weight * ((int(word) >> np.arange(32)) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def subset_survivors(docs: DataFrame, failures: Sequence[str], by: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """``by``, and how many rows survive each subset of the filters: ``survivors``, an array by subset.

    ``failures`` names up to five boolean columns, true where a row fails that filter; filter i is
    bit i of a subset's number. For each of the boolean columns ``labels`` an array of that name
    counts its true rows alone. Null counts as false. Each task counts its own rows and passes on one
    row for each group. No rows give an empty table.
    """
    if not 0 < len(failures) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be counted, not {len(failures)}")
    ship_code()
    n = len(failures)
    table = np.array([survival_word(failed, n) for failed in range(1 << n)], np.uint32)
    failed = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(failures)), F.lit(0))
    label = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(labels)), F.lit(0))
    slim = docs.select(F.struct(*by).alias("part"), failed.alias("failed"), label.alias("label"))
    # Tasks see a short text in place of the group's columns, which may be of any type.
    slim = slim.select(F.to_json("part", {"ignoreNullFields": "false"}).alias("part"), "failed", "label")
    names = ["survivors", *labels]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, rows in batch.groupby("part", sort=False):
                words, label = table[rows["failed"].to_numpy()], rows["label"].to_numpy()
                found = [positional_popcount(words)]
                found += [positional_popcount(words[label >> i & 1 == 1]) for i in range(len(labels))]
                sums[part] = sums.get(part, 0) + np.stack(found)
        for part, counts in sums.items():
            yield pd.DataFrame({"part": part, "subset": np.arange(1 << n), **{k: c[: 1 << n] for k, c in zip(names, counts)}})

    columns = ", ".join(f"`{c}` bigint" for c in names)
    counted = slim.mapInPandas(count, f"part string, subset int, {columns}")
    total = counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in names])
    rows = F.array_sort(F.collect_list(F.struct("subset", *names)))
    arrays = total.groupBy("part").agg(rows.alias("rows")).select("part", *[F.col("rows")[c].alias(c) for c in names])
    part = F.from_json("part", docs.select(*by).schema)
    return arrays.select(part.alias("part"), *names).select("part.*", *names)


def audit_orders(survivors: DataFrame, names: str, by: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """What every step of every order of the filters does, from :func:`subset_survivors`.

    ``names`` has a letter for each filter. Returns for each group, ``filter_order`` and ``step``:
    ``kept`` rows after the step, ``removed`` by it, ``redundant`` ones that fail its filter but went
    earlier, ``unique_fails`` that fail no other filter, ``lost_<label>`` for each label, and
    ``shapley``, what the filter removes in all orders together.
    """
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, start=1):
            steps.append({"filter_order": "".join(names[j] for j in order), "step": step, "bit": 1 << i, "before": before})
            before |= 1 << i
    kind = "array<struct<filter_order:string,step:int,bit:int,before:int>>"
    rows = survivors.select("*", F.explode(F.from_json(F.lit(json.dumps(steps)), kind)).alias("at"))
    bit, before, every = F.col("at.bit"), F.col("at.before"), (1 << len(names)) - 1

    def left(subset, counts: str = "survivors"):
        return F.get(F.col(counts), subset)

    removed = left(before) - left(before + bit)
    figures = rows.select(
        *by,
        "at.filter_order",
        "at.step",
        "at.bit",
        left(before + bit).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(bit) - removed).alias("redundant"),
        (left(F.lit(every) - bit) - left(F.lit(every))).alias("unique_fails"),
        *[(left(before, c) - left(before + bit, c)).alias(f"lost_{c}") for c in labels],
    )
    return figures.withColumn("shapley", F.sum("removed").over(Window.partitionBy(*by, "bit"))).drop("bit")


def filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a boolean column for each of five filters, true where a text fails it.

    ``short``: under 50 words; ``repetitive``: under 65% of the words are distinct; ``shouting``: over
    5% capitals A-Z; ``symbols``: any of ``#$%&*|``; ``copy``: equal to the text of a smaller id. A null
    text counts as empty, and an empty one is only short, and a copy of other empty ones. Input columns
    of these names are replaced.
    """
    text = text_of(text_col)
    measured = let(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("n_distinct")))
    kept = [c for c in docs.columns if c not in FILTERS]
    # Texts are compared by length and SHA-256, so that no join or sum moves them.
    equal = F.concat_ws(":", F.length(text), F.sha2(text.cast("binary"), 256))
    rows = docs.select(
        F.struct(*kept).alias("doc"), F.col(id_col).alias("id"), equal.alias("equal"), text.alias("text"), measured.alias("m")
    )
    judged = rows.select(
        "doc",
        "id",
        "equal",
        (F.col("m.n") < 50).alias("short"),
        (100 * F.col("m.n_distinct").cast("long") < 65 * F.col("m.n").cast("long")).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 5 * F.length("text").cast("long")).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"),
    )
    repeated = docs.select(F.col(id_col).alias("id"), equal.alias("equal")).groupBy("equal")
    first = repeated.agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("equal", "first")
    return judged.join(first, "equal", "left").select(
        "doc.*", *FILTERS[:-1], F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("copy")
    )


def audited_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five common filters do to each source of the documents, in all 120 orders.

    The filters are those of :func:`filter_failures`, lettered A to E in their order there.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy(F.col("doc_id").alias("labelled"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_failures(docs).drop("text")
    judged = failures.join(labels, failures["doc_id"] == labels["labelled"], "left")
    judged = judged.withColumn("part", F.coalesce("source", F.lit("")))
    survivors = subset_survivors(judged, FILTERS, ["part"], ["good", "toxic"])
    return audit_orders(survivors, "ABCDE", ["part"], ["good", "toxic"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley",
    )
