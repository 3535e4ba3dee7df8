"""Text operators against plain Python on small rows; all texts are made up for the tests."""

import collections
import math
import random
import re
import time

import pytest

from pricegap.llm.decontaminate import contained_items
from pricegap.llm.html_text import extract_main_text, main_text
from pricegap.llm.importance import kth_largest, log_weights, resample
from pricegap.llm.licenses import RULES, scan_licences
from pricegap.llm.line_dedup import remove_repeated_passages, split_lines
from pricegap.llm.personal_data import KINDS, base_spans, find_personal_data, find_spans, trusted_contexts
from pricegap.llm.quality_rules import quality_rules

VOCABULARY = [f"w{k}" for k in range(400)]


def prose(rng, n):
    """Sentences of made-up words."""
    out = [rng.choice(VOCABULARY) for _ in range(n)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(out))


def documents(spark, rows):
    """Rows with an extra column whose name could clash with a result."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")


def trusted(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "trusted_id long")


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "same text"), (904, "same text"), (None, "no id"), (905, "long " * 30_000)]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = collections.defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k : k + 8])].append(k)
    repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\f")]
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_plain_python(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice(["a", "é", "b\n", "#c", "d|\n"]) for _ in range(rng.randint(0, 60)))) for k in range(150)]
    rows += ODD
    got = quality_rules(documents(spark, rows), trusted(spark, [1, 2])).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    have = collections.Counter((r.doc_id, *(r[n] for n in names)) for r in got)
    assert have == collections.Counter((i, *plain_measures(t)) for i, t in rows)
    assert all(not r.kept for r in got if r.base_failed)


def test_trusted_kind_is_kept_and_junk_is_not(spark):
    rng = random.Random(2)
    good = [(k, prose(rng, 120)) for k in range(200)]
    junk = [(k, " ".join(f"{rng.choice(VOCABULARY)}$$$" for _ in range(120))) for k in range(200, 240)]
    docs, known = documents(spark, good + junk), trusted(spark, range(0, 200, 2))
    for judged in (quality_rules(docs, known), resample(docs, known)):
        kept = {r.doc_id for r in judged.where("kept").collect()}
        assert not kept & {i for i, _ in junk}
        assert len(kept) >= 190


def test_resampling_handles_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD)
    first = resample(docs, trusted(spark, [903])).select("doc_id", "sample_key").collect()
    assert len(first) == len(ODD)
    assert sorted(map(str, first)) == sorted(map(str, resample(docs, trusted(spark, [903])).select("doc_id", "sample_key").collect()))
    assert resample(docs.limit(0), trusted(spark, [])).count() == 0


def test_log_weights_match_plain_python(spark):
    """Every word and pair has a bucket of its own here, but for chance; the pairs' few are counted by bucket."""
    rng = random.Random(12)
    rows = [(k, " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 30)))) for k in range(60)] + ODD[:5]
    df = spark.createDataFrame([(i, t, 1.0, "x") for i, t in rows], "doc_id long, text string, log_weight double, ratios string")
    texts = [(t or "").split() for _, t in rows]
    vocabulary = sorted({w for t in texts for w in t})
    pairs = [(a, b) for a in vocabulary for b in vocabulary]
    hashed = spark.createDataFrame(pairs, "a string, b string").selectExpr("a", "b", "xxhash64(xxhash64(a), xxhash64(b)) & 4095 AS h").collect()
    bucket_of = {(r.a, r.b): r.h for r in hashed}
    grams = [t + [bucket_of[p] for p in zip(t, t[1:])] for t in texts]
    n_all = collections.Counter(g for x in grams for g in x)
    n_trusted = collections.Counter(g for x in grams[:20] for g in x)
    share = n_trusted.total() / n_all.total()
    want = [sum(math.log((n_trusted[g] + 5) / (n_all[g] * share + 5)) for g in x) for x in grams]
    got = log_weights(df, trusted(spark, range(20)))
    assert sorted(got.columns) == sorted(df.columns) and {r.ratios for r in got.collect()} == {"x"}
    assert sorted(r.log_weight for r in got.collect()) == pytest.approx(sorted(want))


def test_no_row_carries_the_ratios(spark):
    """They are a million numbers, so copying them into each row costs more than the weighing."""
    docs = documents(spark, ODD)
    for judged in (log_weights(docs, trusted(spark, [903])), resample(docs, trusted(spark, [903])).where("kept")):
        plan = judged._jdf.queryExecution().optimizedPlan().toString()
        assert "scalar-subquery" in plan and "AS ratios" not in plan


@pytest.mark.parametrize("k", [1, 7, 50, 100])
def test_kth_largest(spark, k):
    values = [float(v % 40) if v % 3 else v * 1e6 for v in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_contained_items_match_plain_python(spark):
    rng = random.Random(3)
    items = [(k, prose(rng, rng.randint(3, 40))) for k in range(40)] + [(40, None)]
    rows = list(ODD)
    for k in range(120):
        text = prose(rng, rng.randint(0, 300))
        if k % 3 == 0:
            words = items[k % 40][1].upper().split()
            if k % 2:
                words[len(words) // 2] = "changed"
            text += "\n" + " ".join(words) + ", " + prose(rng, 20)
        rows.append((k, text))

    def shingles(text):
        words = re.sub(r'[.,;:!?"()]', " ", (text or "").lower()).split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    want = set()
    for i, t in rows:
        for item, x in items:
            s = shingles(x)
            if i is not None and s and 10 * len(s & shingles(t)) >= 8 * len(s):
                want.add((i, item))
    found = contained_items(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert want


def test_repeated_passage_stays_once(spark):
    rng = random.Random(4)
    passage = prose(rng, 90)
    texts = {k: prose(rng, 60) + "\n" + (passage + " " if k % 2 else "") + prose(rng, 60) for k in range(30)}
    got = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts.items())).collect()}
    middle = passage[120:-120]
    assert [k for k in got if middle in got[k]] == [1]
    assert all(got[k] == texts[k] for k in texts if k % 2 == 0 or k == 1)
    assert all(texts[k][:200] in got[k] and texts[k][-200:] in got[k] for k in texts)


def test_every_line_of_a_repeated_passage_goes(spark):
    """Passages of two to seven lines, long and short ones; each stands in two documents."""
    rng = random.Random(6)
    rows, alone = [], {}
    for k in range(60):
        lines = [" ".join(f"p{k}x{j}y{rng.randint(0, 9)}" for _ in range(rng.choice([1, 2, 8]))) + ". " for j in range(2 + k % 6)]
        lines[k % 2] = f"p{k} " * 20 + "end. "
        alone[2 * k + 1] = f"before {k} here. ", f"after {k} here."
        rows += [(2 * k, f"first {k}. " + "".join(lines) + f"last {k}."), (2 * k + 1, "".join(lines).join(alone[2 * k + 1]))]
    got = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert got == {i: "".join(alone[i]) if i in alone else t for i, t in rows}


def test_repeated_passages_in_odd_rows(spark):
    docs = documents(spark, ODD)
    got = remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_removed_lines"]
    assert collections.Counter((r.doc_id, r.text) for r in got.collect()) == collections.Counter(ODD)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_overlapping_passages_each_keep_a_whole_copy(spark):
    a, b, c = (f"{x * 40}.\n" for x in "abc")
    got = remove_repeated_passages(documents(spark, [(1, b + c), (2, a + b + c), (3, a + b)])).collect()
    assert {r.doc_id: r.text for r in got} == {1: b + c, 2: a + b, 3: ""}


def test_passages_are_found_as_by_comparing_all_texts(spark):
    rng = random.Random(11)
    passages = [prose(rng, rng.randint(50, 90)) + " " for _ in range(25)]
    texts = {k: prose(rng, rng.randint(9, 90)) + " " + rng.choice(passages) + prose(rng, rng.randint(9, 90)) for k in range(120)}

    def copies(texts):
        """Occurrences of 40-word windows beyond the first, over all texts."""
        found = collections.Counter()
        for text in texts:
            w = text.split()
            found.update({tuple(w[i : i + 40]) for i in range(len(w) - 39)})
        return sum(n - 1 for n in found.values())

    got = remove_repeated_passages(documents(spark, texts.items())).collect()
    assert copies(r.text for r in got) <= 0.05 * copies(texts.values())
    # What no other text has stays: every word of the shared passages that goes is still in some text.
    assert collections.Counter(w for r in got for w in r.text.split()).keys() == {w for t in texts.values() for w in t.split()}
    assert all(p.strip() in " ".join(r.text for r in got) for p in passages if any(p in t for t in texts.values()))


def test_split_lines_lose_nothing(spark):
    texts = ["a. b\nc", "", "\n\n", "x! \x1e y? z. ", "no end"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert ["".join(r[0]) for r in df.select(split_lines(df.t)).collect()] == texts


LUHN_CARD = "4539578763621486"  # made up for the test; passes the checksum


def test_base_spans_match_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice("a%.@1+2 -(9é0.") for _ in range(rng.randint(0, 30)))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                n_digits = len(re.sub(r"\D", "", m[0]))
                fits = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))}
                if fits.get(kind, 8 <= n_digits <= 15):
                    want.append((kind, m.start(), m.end()))
        assert [(KINDS[k], a, b) for k, a, b in base_spans(text) if KINDS[k] != "card"] == want, text
    assert base_spans(f"é {LUHN_CARD[:4]} {LUHN_CARD[4:]} 4539578763621487") == []
    assert base_spans(f"é {LUHN_CARD[:4]} {LUHN_CARD[4:]}.") == [(2, 2, 19)]


def test_contexts_of_known_identifiers_find_others(spark):
    """Made-up numbers; the last one has no known form and is found by the words before it."""
    rows = [(k, f"please call phone: +1 (555) 010-{1000 + k} today") for k in range(12)]
    rows += [(50, "please call phone: 0555/010-7788 today"), (51, "room number is 123456 here"), *ODD]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert [(s.kind, s.start, s.stop) for s in found[50].learned] == [(3, 19, 32)]
    assert not found[51].learned and not found[51].base
    assert len(found[3].base) == 1 and not found[900].base


def test_found_values_are_seeds_of_further_contexts(spark):
    """Made-up numbers: known phones stand after one context, its other values after the next one, and so on."""
    rows = [f"call phone: +1 (555) 010-{1000 + k}" for k in range(10)]
    for k, (before, after) in enumerate([("call phone", "ring me"), ("ring me", "dial now"), ("dial now", "text us")]):
        rows += [f"{place} {80_000 + 10 * k + j}" for j in range(9 - 2 * k) for place in (before, after)]
    rows += ["text us 99999"] + [f"room number {70_000 + k}" for k in range(9)] + ["room number 80001"]
    found = find_personal_data(documents(spark, enumerate(rows))).collect()
    learned = {rows[r.doc_id] for r in found if r.learned}
    assert learned == {r for r in rows if not r.startswith("room") and "(555)" not in r}


def plain_contexts(seen, min_seeds=5, min_share=0.5):
    pairs = {}
    for context, value, kind in seen:
        pairs[context, value] = max(kind, pairs.get((context, value), -1))
    values, places = collections.defaultdict(set), collections.defaultdict(set)
    for context, value in pairs:
        values[context].add(value)
        places[value].add(context)
    trusted, found = set(), set()
    while True:
        known = {c: sum(pairs[c, v] >= 0 or v in found for v in values[c]) for c in values}
        now = {c for c, n in known.items() if n >= min_seeds and n >= min_share * len(values[c])}
        if now == trusted:
            return trusted
        trusted = now
        found = {v for v in places if len(places[v] & trusted) >= min_share * len(places[v])}


def test_trusted_contexts_match_plain_python(spark):
    rng = random.Random(8)
    for n_values in (40, 60, 90):
        seen = []
        for _ in range(500):
            value = rng.randrange(n_values)
            seen.append((f"c{(value // 6 + rng.choice([0, 0, 0, 1, 1, rng.randrange(20)])) % 20}", f"v{value}", value % 4 if value < 12 else -1))
        df = spark.createDataFrame(seen, "context string, value string, kind int")
        want = plain_contexts(seen)
        assert {r.context for r in trusted_contexts(df).collect()} == want
        assert want
    assert trusted_contexts(df.limit(0)).count() == 0


def test_contexts_hold_whole_words():
    long = "x" * 200
    for text, context in ((f"{'long' * 30} word 12345", None), ("My  (phone): 12345", "my phone"), ("phone 12345", ""), (f"{long} a 12345", None)):
        seen = find_spans(text)["seen"]
        assert [s["context"] for s in seen] == ([context] if context else []) or (context is None and len(seen) == 1)
    assert find_spans(f"{long} a 12345")["seen"][0]["context"] != find_spans(f"{long}x a 12345")["seen"][0]["context"]


def test_possible_identifiers_span_groups_of_digits():
    """Made-up numbers; the card number fails its checksum."""
    for value in ("(555) 010-7788", "555 010 7788", "4539 5787 6362 1487", "555.010.7788", "0555 (010) 7788", "AB-123456"):
        seen = find_spans(f"please call phone: {value} today")["seen"]
        assert [(s["value"], s["context"], s["kind"]) for s in seen] == [(value, "call phone", -1)]
    seen = find_spans("my numbers are 5550 +1 555 010 7788 and (1234)")["seen"]
    assert [s["value"] for s in seen] == ["+1 555 010 7788", "5550", "1234"]


def test_main_text_leaves_clutter_out(spark):
    """A made-up page."""
    page = (
        "<html><head><title>T</title><script>if (a<b) x='<p>no</p>'</script></head><body><header>Site</header>"
        "<nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies.</div>"
        "<article><h1>A &amp; B</h1><p>First  paragraph,\n with <b>bold</b> words, and more of them.<p>Short."
        "<aside>See also</aside><form><input value=x>Sign up</form><ul><li>An item of the article.</li></ul></article>"
        "<section id=comments><p>I liked this very much, thank you for a long and careful text.</p></section>"
        "<footer>&copy; us</footer></body></html>"
    )
    assert main_text(page) == "A & B\nFirst paragraph, with bold words, and more of them.\nShort.\nAn item of the article."
    odd = ["", None, "plain", "<p>open <b>tags", "<"]
    pages = spark.createDataFrame([(k, h) for k, h in enumerate(odd)], "page_id long, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == ["", "", "plain", "open tags", "<"]


LONG = "<p>A long paragraph, made up for the test, with many words, commas, and full stops. It goes on, and on.</p>" * 12


def test_main_text_keeps_title_lead_and_short_sections():
    for tag in ("article", "main", "div"):
        page = f"<body><ul><li>Home<li>News</ul><{tag}><h1>Title</h1><p>The lead, in one sentence.</p><div>{LONG}</div></{tag}></body>"
        assert main_text(page).startswith("Title\nThe lead, in one sentence.\nA long"), tag
    page = f"<article><section>{LONG}</section><section><h2>End</h2><p>A short last section.</p></section></article>"
    assert main_text(page).endswith("End\nA short last section.")


def test_names_like_clutter_do_not_discard_prose():
    share = "<div class=share-box>Share this</div>"
    assert main_text(f"<body><div class='content has-sidebar'><h1>Title</h1>{LONG}{share}</div></body>").count("\n") == 12
    section = "<section id=related-work><h2>Related work</h2><p>Others wrote about this, at length, and in many places. We name them here, one by one.</p></section>"
    text = main_text(f"<article><h1>Title</h1>{LONG}{section}{share}</article>")
    assert "Related work\nOthers wrote" in text and "Share" not in text


REMARK = "<p>I liked this very much, thank you for a long and careful text, with so many commas.</p>"  # made up


@pytest.mark.parametrize("name", ["comments", "comment-list", "user-comments", "comments-area wide", "comment-12"])
def test_reader_comments_are_left_out_even_if_they_read_like_prose(name):
    for page in ("<body><h1>Title</h1>{0}<div class='{1}'>{2}</div></body>", "<article><h1>Title</h1>{0}<div id='{1}'>{2}</div></article>"):
        assert "liked" not in main_text(page.format(LONG, name, REMARK * 15))
    thread = f"<div class='{name}'>" + f"<article class=comment-body>{REMARK}</article>" * 20 + "</div>"
    assert main_text(f"<body><article><h1>Title</h1>{LONG}</article>{thread}</body>").count("\n") == 12


def test_wrappers_that_mention_comments_are_kept():
    for name in ("has-comments", "comments-open", "comments"):
        assert main_text(f"<body><div class='{name}'><h1>Title</h1>{LONG}</div></body>").startswith("Title\nA long")
    assert main_text(f"<article>{LONG}<section id=comments-on-the-method>{LONG}</section></article>").count("A long") == 24


def test_forms_are_left_out_unless_the_page_stands_in_one():
    sign_up = "<form><p>Your name</p><label>Sign up here</label></form>"
    for page in (f"<form>{LONG}<input></form>", f"<form><div><article>{LONG}</article></div></form>", f"<div>{LONG}{sign_up}</div>"):
        text = main_text(f"<body>{page}</body>")
        assert text.count("A long") == 12 and "Sign up" not in text
    assert main_text(f"<body>{sign_up}</body>").count("A long") == 0


def test_deep_nesting_costs_no_more_than_a_wide_page():
    started = time.process_time()
    assert main_text("<div>" * 20_000 + "text" + "</div>" * 20_000) == "text"
    assert main_text("<section><p>text" * 10_000).count("text") == 10_000
    assert time.process_time() - started < 5


def test_main_text_of_repeated_long_and_clashing_rows(spark):
    html = f"<article>{LONG * 500}</article>"
    pages = spark.createDataFrame([(1, html, "x", 5), (1, html, "x", 5)], "page_id int, html string, text string, n_chars int")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "text", "n_chars"]
    assert [(r.text.count("A long"), r.n_chars) for r in got.collect()] == [(6000, len(main_text(html)))] * 2
    assert extract_main_text(pages.limit(0)).collect() == []


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""


def test_licences_need_their_sentences_in_order(spark):
    grant, notice, warranty = MIT_TEXT.split("\n\n")
    texts = {
        "full": "Some code.\n" + MIT_TEXT, "swapped": "\n\n".join([warranty, notice, grant]), "short": "Text\nLicensed under the Apache License, Version 2.0.",
        "none": "A driving licence is needed.", "null": None,
    }
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r.name: r.licences for r in scan_licences(df).collect()}
    assert got == {"full": ["MIT"], "swapped": [], "short": ["Apache-2.0"], "none": [], "null": []}


NOTICES = {
    "MIT": MIT_TEXT + """ IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED.""",
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.""",
    "GPL-notice": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "GPL-3.0": "Released under the GNU General Public License v3 or later.",
    "GPL-2.0": "Licensed under the terms of the\nGPL version 2.",
    "CC-BY-NC-SA": "This text is licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND": "This text is licensed under CC BY-NC-ND 4.0.",
    "CC-BY-NC": "This text is licensed under CC BY-NC 4.0.",
    "CC-BY-SA": "This text is available under a Creative Commons BY-SA 4.0 licence.",
    "CC-BY": "This text is licensed under CC BY 4.0.",
}


def test_standard_notices_are_recognised(spark):
    texts = {name: f"Heading\n\nCopyright (c) 2020 Someone\n{text}\n\nMore text" for name, text in NOTICES.items()}
    third = NOTICES["BSD-3-Clause"].index("3. Neither"), NOTICES["BSD-3-Clause"].index("THIS SOFTWARE")
    texts["BSD-2-Clause"] = NOTICES["BSD-3-Clause"][: third[0]] + NOTICES["BSD-3-Clause"][third[1] :]
    texts["GPL-notice "] = NOTICES["GPL-notice"].replace("software: you", "software; you")
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r.name: r.licences for r in scan_licences(df).collect()}
    assert got == {name: [name.strip()] for name in texts}
    assert {name for name, _ in RULES} <= {name.strip() for name in texts} | {name for names in STATEMENTS.values() for name in names}


STATEMENTS = {
    "Released under the GPL v3.": ["GPL-3.0"],
    "This text is available under CC BY 4.0.": ["CC-BY"],
    "It is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY"],
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence": ["CC-BY-NC-SA"],
    "licensed under Creative Commons Attribution-NoDerivatives 4.0": ["CC-BY-ND"],
    "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
    "Licensed under MIT.": ["MIT"],
    "Distributed under the terms of the GNU Lesser General Public License (LGPL), version 2.1": ["LGPL-2.1"],
    "released under the LGPLv3": ["LGPL-3.0"],
    "offered under the GNU Affero General Public License v3.0": ["AGPL-3.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
    "Published under CC0 1.0 Universal.": ["CC0-1.0"],
    "released under the 3-Clause BSD License": ["BSD-3-Clause"],
    "released under the ISC licence": ["ISC"],
    "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint main() {}": ["Apache-2.0", "MIT"],
    "The study was published under MIT supervision; they were released under heavy guard.": [],
    "": [],
}


def test_short_statements_and_tags_name_their_licence(spark):
    rows = [(t, "kept", 1) for t in STATEMENTS] + [("word " * 100_000 + next(iter(STATEMENTS)), "kept", 1)]
    df = spark.createDataFrame(rows + rows[:1], "text string, found string, licences int")
    got = scan_licences(df)
    assert got.columns == ["text", "found", "licences", "licence_sentences"] and got.count() == len(rows) + 1
    assert {r.text: r.licences for r in got.collect() if len(r.text) < 1000} == STATEMENTS
    assert [r.licences for r in got.collect() if len(r.text) > 1000] == [["GPL-3.0"]]
    assert scan_licences(df.limit(0)).count() == 0
