"""Licence scan: known licence sentences, and the licences whose rules their order meets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm.text import let, text_of

# Names of licences in a statement such as "released under the MIT License", written like the
# sentences below. Where one name begins another, the longer one comes first.
BY, NC, SA, ND = r"(cc|creative commons) (by|attribution)", "( nc| non ?commercial)", "( sa| share ?alike)", "( nd| no ?deriv(ative)?s)"
VERSION = "( version| v)? ?v?"
NAMES = {
    "Apache-2.0": rf"apache( software)?( licen[cs]e)?{VERSION}2( 0)?( licen[cs]e)?",
    "MIT": r"(mit|expat|x11) licen[cs]e",
    "BSD-3-Clause": r"(bsd 3 clause|3 clause bsd|(new|modified|revised) bsd)( licen[cs]e)?",
    "BSD-2-Clause": r"(bsd 2 clause|2 clause bsd|(simplified|freebsd) bsd)( licen[cs]e)?",
    "ISC": r"isc licen[cs]e",
    "AGPL-3.0": rf"(gnu )?(affero general public licen[cs]e( agpl)?|agpl){VERSION}3( 0)?",
    "LGPL-3.0": rf"(gnu )?(lesser general public licen[cs]e( lgpl)?|lgpl){VERSION}3( 0)?",
    "LGPL-2.1": rf"(gnu )?(lesser general public licen[cs]e( lgpl)?|lgpl){VERSION}2 1",
    "GPL-3.0": rf"(gnu )?(general public licen[cs]e( gpl)?|gpl){VERSION}3( 0)?",
    "GPL-2.0": rf"(gnu )?(general public licen[cs]e( gpl)?|gpl){VERSION}2( 0)?",
    "MPL-2.0": rf"(mozilla public licen[cs]e( mpl)?|mpl){VERSION}2( 0)?",
    "EPL-2.0": rf"(eclipse public licen[cs]e( epl)?|epl){VERSION}2( 0)?",
    "BSL-1.0": r"boost software licen[cs]e",
    "CC0-1.0": r"(creative commons (zero|cc0)|cc0|cc zero)",
    "Unlicense": r"unlicense",
    "CC-BY-NC-SA": BY + NC + SA,
    "CC-BY-NC-ND": BY + NC + ND,
    "CC-BY-NC": BY + NC,
    "CC-BY-SA": BY + SA,
    "CC-BY-ND": BY + ND,
    "CC-BY": BY,
}
UNDER = "(licen[cs]ed|released|distributed|available|published|provided|offered) under (the |an? )?(terms (and conditions )?of (the |an? )?)?"

# Sentence identifiers and how the sentences read in lower case, words and digits only. A space
# stands for anything between two words, also a line break or a full stop as in "v. 2.0"; "..." for
# up to 30 words.
SENTENCES = {
    "spdx": r"spdx license identifier \w+",
    "apache2-comply": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at",
    "apache2-asis": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    "apache2-see": r"see the license for the specific language governing permissions and limitations under the license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-asis": r"the software is provided as is without warranty of any kind",
    "mit-liable": r"in no event shall the authors or copyright holders be liable for any claim damages or other liability",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "isc-asis": r"the software is provided as is and ... disclaims? all warranties",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the name of ... may be used to endorse or promote products derived from this software",
    "bsd-asis": r"this software is provided by the ... as is and any express or implied warranties",
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "gpl-hope": r"this program is distributed in the hope that it will be useful",
    "gpl-copy": r"you should have received a copy of the gnu general public license along with this program",
    "mpl2": r"this source code form is subject to the terms of the mozilla public license v 2 0",
    "public-domain": r"this is free and unencumbered software released into the public domain",
}
STATEMENTS = {f"under-{name}": UNDER + pattern for name, pattern in NAMES.items()}
SENTENCES |= STATEMENTS | {"licensed-mit": r"licen[cs]ed under (the )?mit"}

# Licences and the sentence identifiers that they need, in order. Longer rules come first, and
# what a rule has used is not read again.
RULES = [
    ("MIT", "mit-grant mit-notice mit-asis mit-liable"),
    ("MIT", "mit-grant mit-notice mit-asis"),
    ("ISC", "isc-grant isc-asis"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse bsd-asis"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary bsd-asis"),
    ("Apache-2.0", "under-Apache-2.0 apache2-comply apache2-copy apache2-asis apache2-see"),
    ("GPL-notice", "gpl-free gpl-hope gpl-copy"),
    ("GPL-notice", "gpl-free"),
    ("MPL-2.0", "mpl2"),
    ("Unlicense", "public-domain"),
    ("MIT", "licensed-mit"),
] + [(name, f"under-{name}") for name in NAMES]
# A tag names its licence, or several joined by operators, in the standard's own spelling.
SPDX_NAME, SPDX_OPERATOR = r"[A-Za-z0-9]+(?:[.-]+[A-Za-z0-9]+)*\+?", r"[ ()]+(?:OR|AND|WITH)[ ()]+"
SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t(]*({SPDX_NAME}(?:{SPDX_OPERATOR}{SPDX_NAME})*)"


def _identifiers(plain: Column) -> Column:
    """Identifiers of the licence sentences, in their order.

    Wrapped lines, lists and abbreviations make it unsure where a sentence ends, so sentences are
    looked for across such places."""
    patterns = {name: p.replace(" ... ", " (?:[^ ]+ ){1,30}?") for name, p in SENTENCES.items()}
    any_sentence = "|".join([p for name, p in patterns.items() if name not in STATEMENTS] + [f"{UNDER}(?:{'|'.join(NAMES.values())})"])
    found = F.regexp_extract_all(plain, F.lit(rf"(?<![^ ])(?:{any_sentence})(?![^ ])"), F.lit(0))
    return F.transform(found, lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in patterns.items()]))


def _licences(sequence: Column) -> Column:
    """Licences whose rules match the sequence of identifiers, each written ``<name>``."""
    rules = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids.split())).alias("ids")) for name, ids in RULES]
    )
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(acc: Column, rule: Column) -> Column:
        found = F.when(F.contains(acc["rest"], rule["ids"]), F.concat(acc["found"], F.array(rule["name"]))).otherwise(acc["found"])
        return F.struct(F.replace(acc["rest"], rule["ids"], F.lit("|")).alias("rest"), found.alias("found"))

    return F.aggregate(rules, start, apply, lambda acc: F.array_sort(F.array_distinct(acc["found"])))


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licences``, the licences the text states, and ``licence_sentences``.

    ``licence_sentences`` lists the identifiers of all licence sentences in their order; a licence
    is found where its rule's identifiers follow each other, or where an SPDX tag names it. A text that names none, an empty text
    and a null text get empty lists. Each row is read for itself; repeated rows give equal results,
    an empty table an empty one. Input columns named like a result are replaced.
    """
    text = text_of(text_col)
    none = F.array().cast("array<string>")

    def read(plain: Column) -> Column:
        def result(ids: Column) -> Column:
            stated = F.when(F.size(ids) > 0, _licences(F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")))).otherwise(none)
            tags = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), lambda t: F.split(t, SPDX_OPERATOR)))
            tagged = F.when(F.array_contains(ids, "spdx"), F.array_sort(F.array_union(stated, tags))).otherwise(stated)
            return F.struct(tagged.alias("licences"), ids.alias("licence_sentences"))

        return let(F.array_compact(_identifiers(plain)), result)

    found = let(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), read)
    kept = [c for c in docs.columns if c not in ("licences", "licence_sentences")]
    rows = docs.select(F.struct(*kept).alias("row"), found.alias("found"))
    return rows.select(*[F.col("row")[c].alias(c) for c in kept], "found.licences", "found.licence_sentences")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document states."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
