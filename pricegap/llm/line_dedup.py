"""Passages that repeat across documents, as content-defined chunks of lines.

A rolling hash runs over the lines of every text, two at a time, and is looked up in the hashes of all
texts. A chunk begins where the hash starts to be found elsewhere and ends where it no longer is, so its
boundaries depend on its own lines alone and are the same wherever the passage stands. What a chunk
holds is then compared byte by byte and cut from all texts but one. Lines are pieces that end with a line
break or a full stop, so a passage is also found inside a long paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm.text import let, text_of
from pricegap.session import new_workspace

LINE_ENDS = ("\n", ". ", "! ", "? ")
# Stands for the cut between two lines: a character that texts are not expected to hold, and
# that is given back unchanged if they do.
CUT = "\x1e"


def split_lines(text: Column) -> Column:
    """The text's lines with their ends; joined, they are the text again."""
    cut = text
    for end in LINE_ENDS:
        cut = F.replace(cut, F.lit(end), F.lit(end + CUT))
    plain = F.filter(F.split(cut, CUT), lambda line: line != "")
    odd = F.filter(F.split(text, r"(?<=\n|[.!?] )"), lambda line: line != "")
    return F.when(F.contains(text, F.lit(CUT)), odd).otherwise(plain)


def rolling_hashes(lines: Column) -> Column:
    """For each line but the last, the hash of it and the next."""
    hashes = F.transform(lines, lambda x: F.xxhash64(x))
    pairs = let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))
    return F.slice(pairs, 1, F.greatest(F.size(lines) - 1, F.lit(0)))


def chunk_places(found: Column, lines: Column, min_chars: int) -> Column:
    """The places of ``found`` that lie in chunks of ``min_chars``; places that follow each other are one."""

    def whole(places: Column) -> Column:
        first = F.filter(places, lambda p, i: (i == 0) | (F.get(places, i - 1) < p - 1))
        last = F.filter(places, lambda p, i: F.coalesce(F.get(places, i + 1) > p + 1, F.lit(True)))
        chunks = F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))

        def size(chunk: Column) -> Column:
            return F.length(F.array_join(F.slice(lines, chunk["first"] + 1, chunk["last"] - chunk["first"] + 2), ""))

        large = F.filter(chunks, lambda c: size(c) >= min_chars)
        return F.flatten(F.transform(large, lambda c: F.sequence(c["first"], c["last"])))

    return let(F.array_sort(found), whole)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 60
) -> DataFrame:
    """``docs`` with each repeated passage cut from all texts but one, and ``n_removed_lines``.

    A passage has at least two lines and ``min_chars`` characters. The copy of two lines that stays is
    the one in the document with the smallest id, and there the first; those lines stay even if they are
    part of another passage, so none is lost between two texts. All other text stays as it is, white space
    included.

    A text whose every line repeats becomes empty; empty and null texts stay so. Equal rows with
    equal ids count as one document: each keeps its text. An empty table gives an empty result. An
    input column named ``n_removed_lines`` is replaced.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col, "n_removed_lines")]
    keyed = docs.select(
        F.col(id_col).alias("key_id"),
        F.xxhash64(id_col, text_of(text_col)).alias("key_text"),
        F.col(text_col).cast("string").alias("body"),
        *([F.struct(*others).alias("others")] if others else []),
    )
    lines = split_lines(text_of("body"))
    # The hash of id and text stands for a document in all joins, so the texts are shuffled once.
    key = ["key_id", "key_text"]
    # Written once, the hashes are counted and then looked up without reading the texts again.
    path = new_workspace(docs.sparkSession, "lines") + "/hashes"
    keyed.select("key_text", F.posexplode(rolling_hashes(lines)).alias("place", "hash")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    repeated = found.groupBy("hash").count().where("count > 1").select("hash")
    places = found.join(repeated, "hash", "left_semi").groupBy("key_text").agg(F.collect_set("place").alias("found"))

    in_chunks = F.when(F.col("found").isNotNull(), let(lines, lambda x: chunk_places(F.col("found"), x, min_chars)))
    texts = keyed.join(places, "key_text", "left").select(*keyed.columns, in_chunks.alias("places"))

    def pieces(lines: Column) -> Column:
        return F.transform("places", lambda p: F.struct(p.alias("place"), F.concat(F.get(lines, p), F.get(lines, p + 1)).alias("piece")))

    compared = texts.where("places IS NOT NULL").select(*key, F.explode(let(lines, pieces)).alias("p"))
    by_text = compared.groupBy("p.piece").agg(F.min(F.struct(*key, "p.place")).alias("first"), F.count(F.lit(1)).alias("n"))
    # What the first document that has a piece learns of it: whether others do have it, or just its hash.
    firsts = by_text.groupBy("first.key_text").agg(
        F.collect_list(F.when(F.col("n") > 1, F.col("first.place"))).alias("stays"),
        F.collect_list(F.when(F.col("n") == 1, F.col("first.place"))).alias("alone"),
    )
    joined = texts.join(firsts, "key_text", "left")

    def without_repeats(lines: Column) -> Column:
        none = F.array().cast("array<int>")
        stays, alone = F.coalesce("stays", none), F.coalesce("alone", none)

        def both_lines(places: Column) -> Column:
            return F.flatten(F.transform(places, lambda p: F.array(p, p + 1)))

        goes = F.array_except("places", F.concat(stays, alone))
        cut = F.array_except(both_lines(goes), both_lines(stays))
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        return F.struct(F.array_join(F.transform(rest, lambda i: F.get(lines, i)), "").alias("text"), F.size(cut).alias("n"))

    result = joined.withColumn("cut", F.when(F.col("places").isNotNull(), let(lines, without_repeats)))
    n_removed = F.coalesce("cut.n", F.lit(0))
    columns = {c: F.col("others")[c] for c in others}
    columns |= {id_col: F.col("key_id"), text_col: F.when(n_removed > 0, F.col("cut.text")).otherwise(F.col("body"))}
    order = [c for c in docs.columns if c != "n_removed_lines"]
    return result.select(*[columns[c].alias(c) for c in order], n_removed.alias("n_removed_lines"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
