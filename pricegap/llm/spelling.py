"""Spelling variants: words one letter apart, each led back to the form that people mostly write.

A word is described by how many of its letters fall into each of sixteen groups. One inserted, deleted
or replaced letter raises at most one of these counts by one and lowers at most one. So the words are
kept in a trie by their counts, one group a level, and a depth-first search for the neighbours of a
word may spend one letter too many and one too few on its way down. The words at the leaves it reaches
are then compared letter by letter.

Two words that differ in their counts are found from the side that has more letters in the first group
where they differ, so a search spends its surplus first. The trie is dealt out by its upper levels:
each task searches whole subtrees, for the words whose search leads there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap._workers import ship_code
from pricegap.llm.text import text_of
from pricegap.session import shared_dir

N_GROUPS = 16
# The trie is dealt out by as many levels as it takes to leave no subtree with more words than this.
SUBTREE_WORDS = 50_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What a search has spent on its way.
NOTHING, SURPLUS, BOTH = 0, 1, 2


def letter_counts(word: str) -> bytes:
    """Letters of the word in each group. 255 stands for more, too, which keeps neighbours close."""
    counts = [0] * N_GROUPS
    for letter in word:
        counts[ord(letter) % N_GROUPS] += 1
    return bytes(min(c, 255) for c in counts)


def entries(counts: bytes) -> Iterator[tuple[bytes, int]]:
    """Upper levels at which a search for neighbours enters the trie, and what it has spent by then."""
    yield counts, NOTHING
    for i, c in enumerate(counts):
        if c:
            less = counts[:i] + bytes([c - 1]) + counts[i + 1 :]
            yield less, SURPLUS
            for j in range(i + 1, len(counts)):
                if less[j] < 255:
                    yield less[:j] + bytes([less[j] + 1]) + less[j + 1 :], BOTH


def leaves(trie: dict, counts: bytes, spent: int) -> Iterator[tuple[dict, int]]:
    """All leaves within reach, and what each has cost."""
    if not counts:
        yield trie, spent
        return
    c, rest = counts[0], counts[1:]
    if c in trie:
        yield from leaves(trie[c], rest, spent)
    if spent == NOTHING and c - 1 in trie:
        yield from leaves(trie[c - 1], rest, SURPLUS)
    if spent == SURPLUS and c + 1 in trie:
        yield from leaves(trie[c + 1], rest, BOTH)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one letter replaced in ``b``, or taken from it, makes ``a``. ``b`` is not shorter."""
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :] and a != b


def halves(word: str, length: int) -> tuple[str, str]:
    """First and last half that a neighbour of ``length`` letters can share with the word.

    ``length`` is that of the word or one less. One edit leaves one of the halves as it is. Each half
    starts with a mark, so that one dictionary can hold both.
    """
    half = length // 2
    return "<" + word[:half], ">" + word[half + len(word) - length :]


def search_subtree(rows: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, form, form_n``: neighbours found in one subtree, and the commonest of them.

    ``rows`` has the words that live in the subtree (``spent`` -1) and those whose search enters it.
    """
    trie: dict = {}
    searching = defaultdict(list)
    for word, n, counts, spent in zip(rows["word"], rows["n"], rows["rest"], rows["spent"]):
        if spent >= 0:
            searching[counts, spent].append((word, n))
            continue
        node = trie
        for c in counts:
            node = node.setdefault(c, {})
        for half in halves(word, len(word)):
            node.setdefault((len(word), half), []).append((word, n))

    near: dict[str, list] = {}

    def add(word: str, other: str, n: int) -> None:
        found = near.setdefault(word, [0, other, n])
        found[0] += 1
        if n > found[2] or n == found[2] and other < found[1]:
            found[1:] = other, n

    def compare(word: str, n: int, length: int, half: str, leaf: dict, twice: bool) -> None:
        first = word[: length // 2]
        for other, other_n in leaf[length, half]:
            # Those that share both halves count with the first; words with equal counts find each
            # other from both sides.
            if (half[0] == "<" or not other.startswith(first)) and not (twice and other > word) and one_edit_apart(other, word):
                add(word, other, other_n)
                add(other, word, n)

    for (counts, spent), words in searching.items():
        found = list(leaves(trie, counts, spent))
        for word, n in words if found else ():
            size = len(word)
            same = [(size, half) for half in halves(word, size)]
            less = [(size - 1, half) for half in halves(word, size - 1)]
            for leaf, cost in found:
                # A surplus alone means a longer word, unless the counts are too large to tell.
                for key in same + less if size > 254 else less if cost == SURPLUS else same:
                    if key in leaf:
                        compare(word, n, *key, leaf, cost == NOTHING and key[0] == size)
    return pd.DataFrame([(w, *x) for w, x in near.items()], columns=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """``word, n_near, form, form_n`` for each word of ``words(word, n)`` that has a neighbour.

    Neighbours are one edit apart. ``form`` is the one with the largest ``n``, of equal ones the first
    in code-point order. Words are distinct and not null.
    """
    ship_code()
    shared_dir(words.sparkSession)
    counts = F.udf(letter_counts, "binary", useArrow=True)("word")
    counted = words.select("word", F.col("n").cast("bigint").alias("n"), counts.alias("counts")).checkpoint()
    for levels in range(1, N_GROUPS + 1):
        top = F.substring("counts", 1, levels)
        largest = counted.groupBy(top).count().agg(F.max("count")).first()[0] or 0
        if largest <= subtree_words:
            break

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n, counts in zip(batch["word"], batch["n"], batch["counts"]):
                top, rest = counts[:levels], counts[levels:]
                rows.append((top, word, n, rest, -1))
                rows += [(other, word, n, rest, spent) for other, spent in entries(top)]
            yield pd.DataFrame(rows, columns=["top", "word", "n", "rest", "spent"])

    dealt = counted.mapInPandas(deal, "top binary, word string, n bigint, rest binary, spent int")
    found = dealt.groupBy("top").applyInPandas(search_subtree, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms(word, form)``: the last word that the forms lead to.

    Every round doubles the steps taken, so a chain of n forms takes log2(n) rounds. Forms must not
    lead in a circle.
    """
    shared_dir(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        moved = moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def letter_runs(docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for each whole run of Latin letters in each text, A-Z in lower case.

    Runs shorter than ``min_length`` are left out. Null and empty texts have none.
    """
    runs = F.regexp_extract_all(text_of(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{int(min_length)},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).select(id_col, plain_lower(F.col("word")).alias("word"))


def plain_lower(word: Column) -> Column:
    """The word with A-Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: int = 5, subtree_words: int = SUBTREE_WORDS
) -> DataFrame:
    """Every word of ``occurrences(word)`` with the form it is a variant of.

    Words count from ``min_length`` letters and ``min_count`` occurrences ``n`` on. ``n_near`` is the
    number of words one edit apart; the commonest of them, of equal ones the first in code-point
    order, is the word's ``form`` if it is at least ``min_ratio`` times as common. ``root`` is where
    the forms lead in the end, the word itself if it has none. Null words are left out; no words give
    an empty table. Columns other than ``word`` are not read.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be commoner than its variant, or forms could lead in a circle")
    shared_dir(occurrences.sparkSession)
    words = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.where(F.col("n") >= min_count).checkpoint()
    near = near_words(words, subtree_words).withColumnRenamed("form", "near")
    joined = words.join(near, "word", "left")
    is_form = F.col("form_n") >= min_ratio * F.col("n")
    grouped = joined.select(
        "word",
        F.when(is_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(grouped.where("form IS NOT NULL"))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
