"""Near-duplicate texts by SimHash fingerprints, found with a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of
their halves. For 31 bits of each half, the words of the perfect Hamming code are the anchors:
every value lies within one bit of exactly one anchor, its home. A value one bit away is then
within two bits of that home. So each fingerprint goes to all anchors within two bits (the
covering radius plus the distance allowed in a half), 16 for each half, and is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap._workers import ship_code
from pricegap.llm.components import connected_components
from pricegap.session import shared_dir

MAX_BITS = 3
CODE_LENGTH = 31
# Anchors with more fingerprints are split into blocks of this size, compared two at a time.
BLOCK_SIZE = 20_000
# Groups up to this size are compared pair by pair, many groups at once.
SMALL_GROUP = 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; 0 for a text without words."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    n = max(len(parts) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(parts[k : k + n] for k in range(shingle_words)))) if n > 1 else [b" ".join(parts)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32 anchors of each fingerprint (rows), and which of them are homes."""
    prints = prints.astype(np.uint64)
    places = np.arange(1, CODE_LENGTH + 1, dtype=np.uint64)
    found, homes = [], []
    for half in (0, 1):
        value = (prints >> np.uint64(32 * half)) & np.uint64((1 << CODE_LENGTH) - 1)
        syndrome = np.zeros(len(prints), dtype=np.uint64)
        for p in places:
            syndrome ^= p * ((value >> (p - np.uint64(1))) & np.uint64(1))
        mark = np.uint64(half << CODE_LENGTH)
        flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, np.uint64(1)) - np.uint64(1)), np.uint64(0))
        found.append((value ^ flip) | mark)
        homes.append(np.ones(len(prints), dtype=bool))
        for p in places:
            other = p ^ syndrome
            fits = (other > p) & (syndrome > 0)
            two = (np.uint64(1) << (p - np.uint64(1))) | (np.uint64(1) << (np.maximum(other, np.uint64(1)) - np.uint64(1)))
            found.append(np.where(fits, (value ^ two) | mark, np.uint64(1 << 63)))
            homes.append(np.zeros(len(prints), dtype=bool))
    return np.stack(found, axis=1), np.stack(homes, axis=1)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            prints = batch["fingerprint"].to_numpy()[at : at + 10_000]
            places, homes = anchors(prints)
            used = places < np.uint64(1 << 63)
            rows = np.nonzero(used)[0]
            yield pd.DataFrame({"anchor": places[used].astype(np.int64), "fingerprint": prints[rows], "home": homes[used]})


def _near(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MAX_BITS


def linked_to_first(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each connected set to one of them.

    A search takes what it reaches out of the rest at once, so a dense set costs few comparisons.
    """
    rest, a, b = members, [], []
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [np.array([first], dtype=np.uint64)]
        while reached and len(rest):
            for one in reached.pop():
                near = _near(rest, one)
                if near.any():
                    reached.append(rest[near])
                    a.append(rest[near])
                    b.append(np.full(int(near.sum()), first))
                    rest = rest[~near]
                    if not len(rest):
                        break
    if not a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(a), np.concatenate(b)


def _links_of_groups(group: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pd.DataFrame:
    """Links within whole groups; rows are sorted by group."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    of_small = np.repeat(sizes <= SMALL_GROUP, sizes)
    a, b = [], []
    for lag in range(1, min(SMALL_GROUP, len(group))):
        same = (group[lag:] == group[:-lag]) & of_small[lag:] & (home[lag:] | home[:-lag])
        same &= _near(prints[lag:], prints[:-lag])
        a.append(prints[lag:][same])
        b.append(prints[:-lag][same])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        for out, more in zip((a, b), linked_to_first(np.unique(prints[starts[k] : starts[k] + sizes[k]])), strict=True):
            out.append(more)
    if not a:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def _links_of_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of a partition sorted by group; a group that may go on waits for the next batch."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        group = held["group"].to_numpy()
        whole = np.searchsorted(group, group[-1]) if len(group) else 0
        if whole:
            done, held = held.iloc[:whole], held.iloc[whole:]
            yield _links_of_groups(done["group"].to_numpy(), done["fingerprint"].to_numpy().view(np.uint64), done["home"].to_numpy())
    if held is not None and len(held):
        yield _links_of_groups(held["group"].to_numpy(), held["fingerprint"].to_numpy().view(np.uint64), held["home"].to_numpy())


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most three bits apart.

    Where a chain of such pairs exists, a chain of links does; not every pair has a link of its
    own. An anchor with very many fingerprints is dealt out: its fingerprints form blocks, and
    each pair of blocks is searched as a group, so no task holds more than two blocks of it.
    """
    ship_code()
    at_anchors = prints.select("fingerprint").mapInPandas(_to_anchors, "anchor long, fingerprint long, home boolean")
    crowded = at_anchors.groupBy("anchor").count().where(F.col("count") > BLOCK_SIZE)
    n_blocks = F.ceil(F.col("count") / BLOCK_SIZE)
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    pairs = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda x: F.xxhash64("anchor", F.least(x, block), F.greatest(x, block)))
    dealt = at_anchors.join(crowded, "anchor", "left").select(
        F.explode(F.when(F.col("count").isNull(), F.array("anchor")).otherwise(pairs)).alias("group"), "fingerprint", "home"
    )
    in_groups = dealt.repartition("group").sortWithinPartitions("group", "fingerprint")
    return in_groups.mapInPandas(_links_of_sorted, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Texts are linked if their fingerprints differ in at most three of 64 bits; a component is all
    that links reach, and is named by its smallest id. Texts without words, and null texts, have
    fingerprint 0 and are linked like others. A null id gets a component but never names one,
    unless no row of the component has an id. Repeated rows get equal results; an empty table
    gives an empty result. Other columns are neither read nor returned.
    """
    ship_code()

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words)).astype("int64")

    shared_dir(docs.sparkSession)
    printed = docs.select(
        F.col(id_col).alias("id"), fingerprint(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint")
    ).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    reached = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_print = grouped.join(named, "component").select("fingerprint", "component_id")
    return printed.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
