"""Personal data in texts: fixed patterns, and identifiers learned from the words around them.

Emails, network addresses, card and phone numbers have forms of their own. They are the seeds of a
bootstrap: the two words before an identifier are a context, and a context that mostly stands before
identifiers is trusted. A value that mostly stands after trusted contexts is an identifier too, so
it is a seed for further contexts wherever else it stands. This goes on until no context is new.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap._workers import ship_code
from pricegap.llm.text import broadcast_if_small
from pricegap.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; the lookbehind saves trying every digit.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HAS_SEED = re.compile(r"[0-9@]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# Something that could be an identifier: a word with digits, and further groups of digits that
# single spaces, hyphens, dots or brackets join to it.
IN_WORD = r"[^\s\"'<>()|,;]"
WORD_VALUE = re.compile(f"{IN_WORD}*[0-9]{IN_WORD}*")
VALUE = re.compile(
    rf"(?:\((?=[0-9]+\)[ .-]?[0-9]))?{WORD_VALUE.pattern}(?:(?<=[0-9])(?: |\)[ .-]?|[ .-]?\()(?=[0-9]){IN_WORD}*)*"
)
# Contexts are made of these: white space between words, and what stands between them, doesn't count.
CONTEXT_WORD = re.compile(r"[^\W\d_]+")
# Longer runs are lists of numbers, whose words are looked at one by one.
MIN_DIGITS, MAX_DIGITS = 4, 40

SPAN = "struct<kind:int,start:int,stop:int>"
FOUND = f"base array<{SPAN}>, seen array<struct<context:string,value:string,kind:int,start:int,stop:int>>"


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local part, @ and domain; looking from each @ finds them in one pass."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and not NOT_LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of everything that has the form of a kind, by kind and place."""
    if not HAS_SEED.search(text):
        return []
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, m.start(), m.end()))
    spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _context(text: str, words: list[tuple[int, int]], start: int) -> str:
    """The last two words that end before a place, in lower case; ``words`` has the places of all."""
    at = bisect_right(words, start, key=itemgetter(1))
    return " ".join(_short(text[a:b].lower()) for a, b in words[at - 2 : at]) if at >= 2 else ""


def _short(word: str) -> str:
    """The word, or a digest of one that is longer than its digest."""
    return word if len(word) <= 64 else sha256(word.encode("utf-8", "replace")).hexdigest()


def _free(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, bool]]:
    """The spans, in order, and whether they touch none of those taken."""
    at = 0
    for start, stop in spans:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        yield start, stop, at == len(taken) or taken[at][0] >= stop


def _values(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Places of all possible identifiers outside those taken."""
    parts: list[tuple[int, int]] = []
    for a, b, free in _free((m.span() for m in VALUE.finditer(text)), taken):
        whole = free and sum(map(str.isdigit, text[a:b])) <= MAX_DIGITS
        parts += [(a, b)] if whole else [m.span() for m in WORD_VALUE.finditer(text, a, b)]
    for a, b, free in _free(parts, taken):
        if free and sum(map(str.isdigit, text[a:b])) >= MIN_DIGITS:
            yield a, b


def find_spans(text: str | None) -> dict:
    """Base spans, and every possible identifier with its context; kind -1 is not known yet."""
    text = text or ""
    base = base_spans(text)
    spans = list(base)
    if HAS_SEED.search(text):
        spans += [(-1, a, b) for a, b in _values(text, sorted((a, b) for _, a, b in base))]
    words = [m.span() for m in CONTEXT_WORD.finditer(text)] if spans else []
    seen = [{"context": _context(text, words, a), "value": text[a:b], "kind": k, "start": a, "stop": b} for k, a, b in spans]
    return {"base": [{"kind": k, "start": a, "stop": b} for k, a, b in base], "seen": [s for s in seen if s["context"]]}


def trusted_contexts(seen: DataFrame, min_seeds: int = 5, min_share: float = 0.5) -> DataFrame:
    """``context, kind`` of contexts that stand before identifiers, with the kind they mostly have.

    ``seen`` has ``context``, ``value`` and ``kind`` (-1: not known). A context is trusted if at
    least ``min_seeds`` of its different values are known, and they make up ``min_share`` of all.
    An unknown value becomes known if ``min_share`` of its contexts are trusted. Both scores are
    taken in turn until no context is added; what is trusted or known stays so, hence this ends.
    """
    pairs = seen.groupBy("context", "value").agg(F.max("kind").alias("kind")).checkpoint()
    # Others can't have enough seeds, but they count among the contexts of a value.
    able = pairs.groupBy("context").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_seeds).select("context").checkpoint()
    inner = pairs.join(broadcast_if_small(able), "context").checkpoint()
    n_contexts = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("n_contexts"))

    known, n_trusted = inner, -1
    while True:
        is_known = F.col("kind") >= 0
        scored = known.groupBy("context").agg(
            F.count_if(is_known).alias("n_seeds"),
            F.count(F.lit(1)).alias("n"),
            F.mode(F.when(is_known, F.col("kind")), deterministic=True).alias("main_kind"),
        )
        enough = (F.col("n_seeds") >= min_seeds) & (F.col("n_seeds") >= min_share * F.col("n"))
        trusted = scored.where(enough).select("context", "main_kind").checkpoint()
        before, n_trusted = n_trusted, trusted.count()
        if n_trusted in (0, before):
            return trusted.withColumnRenamed("main_kind", "kind")
        after = inner.where("kind < 0").join(broadcast_if_small(trusted), "context").groupBy("value")
        found = after.agg(F.count(F.lit(1)).alias("n"), F.mode("main_kind", deterministic=True).alias("found_kind"))
        found = found.join(n_contexts, "value").where(F.col("n") >= min_share * F.col("n_contexts"))
        found = found.select("value", "found_kind").checkpoint()
        known = inner.join(broadcast_if_small(found), "value", "left").select(
            "context", "value", F.when(is_known, F.col("kind")).otherwise(F.coalesce("found_kind", F.lit(-1))).alias("kind")
        )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``base`` and ``learned`` of every row of ``docs``: arrays of ``(kind, start, stop)``.

    Kinds are numbered as in ``KINDS``; places count characters, the end is not included. ``base``
    holds what has the form of a kind, ``learned`` what only its context gives away. A null or
    empty text gives empty arrays, each repeated row its own result, an empty table an empty one.
    Other columns are neither read nor returned.
    """
    ship_code()
    shared_dir(docs.sparkSession)
    find = F.udf(find_spans, FOUND, useArrow=True)
    rows = docs.select(F.col(id_col).alias("id"), find(F.col(text_col)).alias("f"))
    rows = rows.select("id", F.monotonically_increasing_id().alias("row"), "f.base", "f.seen").checkpoint()
    seen = rows.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    contexts = trusted_contexts(seen).withColumnRenamed("kind", "main_kind")
    learned = seen.where("kind < 0").join(broadcast_if_small(contexts), "context")
    span = F.struct(F.col("main_kind").alias("kind"), "start", "stop")
    learned = learned.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("learned"))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(learned, "row", "left").select(
        F.col("id").alias(id_col), "base", F.coalesce("learned", none).alias("learned")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns, all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts,
        F.sha2(written(F.array_sort("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )
