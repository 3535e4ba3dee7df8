"""Main text of web pages by tag-path ratios.

Blocks of a page that share a path of tags, such as html/body/article/p, tend to be content or
clutter together. Each path is scored by how much text and how much punctuation its blocks hold;
both scores are smoothed along the page and multiplied, and paths above a threshold are content.
The article is the element around them, and all its blocks belong to the text, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable, Iterable
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap._workers import ship_code

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never part of an article.
CLUTTER = frozenset(
    "head nav footer aside script style noscript template iframe svg canvas button select textarea dialog menu object".split()
)
# Words in a class, id or role that such elements often have; prose and page wrappers have them too.
CLUTTER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu modal nav navbar "
    "navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Names made of a word for reader comments and words for a part of a page are only given to comments.
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies respond".split())
PART_NAMES = frozenset(
    "all area article block blog body box container content form group inner item list main page panel post reader readers reply section "
    "text thread user users wrap wrapper".split()
)
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
SECTIONS = frozenset("html body main article section div td table blockquote".split())
# A new one of these ends an open one of the same group.
ENDS_OPEN = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
# These can't stand in a paragraph, so they end it.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# Number of the innermost element, text.
Block = tuple[int, str]


def _names_comments(name: str) -> bool:
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    return bool(words & COMMENT_NAMES) and words <= COMMENT_NAMES | PART_NAMES


class _Page(HTMLParser):
    """The page's elements, numbered in page order, and its blocks outside clutter.

    Element 0 is the page itself. Elements know their parent only, so deep nesting costs no more
    than wide pages do; parents have smaller numbers, and one pass carries sums up or marks down.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.paths, self.hidden = [""], [0], [0], [False]
        self.path_numbers: dict[tuple[int, str], int] = {}
        self.named: set[int] = set()
        self.comments: set[int] = set()
        self.blocks: list[Block] = []
        self.open = [0]
        self.n_open: Counter[str] = Counter()
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text and not self.hidden[self.open[-1]]:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1], text))
        self.text.clear()

    def end_element(self) -> str:
        tag = self.tags[self.open.pop()]
        self.n_open[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if self.tags[self.open[-1]] in (ENDS_OPEN.get(tag, ()) or (("p",) if tag in ENDS_PARAGRAPH else ())):
            self.end_element()
        parent, element = self.open[-1], len(self.tags)
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        if tag not in ("html", "body", "main"):
            if any(map(_names_comments, names)):
                self.comments.add(element)
            if tag != "article" and not CLUTTER_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", " ".join(names))):
                self.named.add(element)
        clutter = tag in CLUTTER or (tag == "header" and not self.n_open["article"])
        self.tags.append(tag)
        self.parents.append(parent)
        self.paths.append(self.path_numbers.setdefault((self.paths[parent], tag), len(self.path_numbers) + 1))
        self.hidden.append(self.hidden[parent] or clutter)
        self.open.append(element)
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.end_block()
        if self.n_open[tag]:
            while self.end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def sums(self, amounts: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the amounts of the elements it holds, its own included."""
        total = [0] * len(self.tags)
        for element, amount in amounts:
            total[element] += amount
        for element in range(len(total) - 1, 0, -1):
            total[self.parents[element]] += total[element]
        return total

    def held(self, blocks: list[Block]) -> list[int]:
        """Characters that each element holds."""
        return self.sums((element, len(text)) for element, text in blocks)

    def outermost(self, marked: set[int]) -> list[int | None]:
        """For each element, the outermost one of those marked that it is or stands in."""
        found: list[int | None] = [0 if 0 in marked else None]
        for element in range(1, len(self.tags)):
            around = found[self.parents[element]]
            found.append(element if around is None and element in marked else around)
        return found


def path_scores(paths: list[Hashable], texts: list[str]) -> dict[Hashable, float]:
    """Smoothed text ratio times smoothed punctuation ratio of each path, in page order."""
    sums: dict[Hashable, list[int]] = {}
    for path, text in zip(paths, texts, strict=True):
        total = sums.setdefault(path, [0, 0, 0])
        total[0] += len(text)
        total[1] += sum(map(text.count, ".,;:!?"))
        total[2] += 1
    counts = np.array(list(sums.values()), dtype=float)
    ratios = np.pad(counts[:, :2] / counts[:, 2:], ((1, 1), (0, 0)), mode="edge")
    smooth = 0.1 * ratios[:-2] + 0.8 * ratios[1:-1] + 0.1 * ratios[2:]
    return dict(zip(sums, smooth[:, 0] * (1 + smooth[:, 1]), strict=True))


def _forms_and_comments(page: _Page) -> set[int]:
    """Forms and reader comments, but not those that the page's main part stands in."""
    seen = [e for e in range(1, len(page.tags)) if not page.hidden[e]]
    titles = page.sums((e, 1) for e in seen if page.tags[e] in ("h1", "main"))
    comments = {e for e in page.comments if not titles[e]}
    in_comments = page.outermost(comments)
    articles = page.sums((e, 1) for e in seen if page.tags[e] == "article" and in_comments[e] is None)
    paragraphs = page.held([b for b in page.blocks if page.tags[b[0]] == "p" and in_comments[b[0]] is None])
    forms = {e for e in seen if page.tags[e] == "form"}
    return comments | {e for e in forms if not (titles[e] or articles[e] or 2 * paragraphs[e] > paragraphs[0])}


def _set_apart(page: _Page, blocks: list[Block]) -> set[int]:
    """Elements named like clutter, without those that hold most of the article or page."""
    held, in_named = page.held(blocks), page.outermost(page.named)
    found = {
        e: (in_named[page.parents[e]] is None, tag == "article", held[e])
        for e, tag in enumerate(page.tags)
        if tag in ("article", "main") and held[e]
    }
    in_core = page.outermost({max(found, key=found.get, default=0)})
    of_core = page.held([b for b in blocks if in_core[b[0]] is not None])
    return {e for e in page.named if 2 * of_core[e] <= of_core[0]}


def _article(page: _Page, blocks: list[Block], content: set[int]) -> tuple[int, bool]:
    """The element around the content, and whether it is marked up as an article.

    From the innermost element with most of the content it goes out to the article, or else as far
    as what is added is mostly content, headings and paragraphs.
    """
    on_paths = page.held([b for b in blocks if page.paths[b[0]] in content])
    inner = max((e for e, tag in enumerate(page.tags) if tag in SECTIONS and on_paths[e] >= 0.8 * on_paths[0]), default=0)
    outside = [inner]
    while outside[-1]:
        outside.append(page.parents[outside[-1]])
    for kind in ("article", "main"):
        marked = [e for e in outside if page.tags[e] == kind]
        if marked:
            return marked[-1], True
    held = page.held(blocks)
    wanted = page.held([b for b in blocks if page.paths[b[0]] in content or page.tags[b[0]] in PROSE])
    for element in outside[:-1]:
        if 2 * (wanted[element] - wanted[inner]) < held[element] - held[inner]:
            break
        inner = element
    return inner, False


def _prose_apart(page: _Page, blocks: list[Block], apart: list[int | None], least_score: float) -> set[int]:
    """Those of the outermost elements set apart whose text mostly stands on paths with this score."""
    if not blocks:
        return set()
    paths = [(apart[e], page.paths[e]) for e, _ in blocks]
    scores = path_scores(paths, [text for _, text in blocks])
    balance: Counter[int] = Counter()
    for path, (_, text) in zip(paths, blocks, strict=True):
        balance[path[0]] += len(text) if scores[path] >= least_score else -len(text)
    return {e for e, n in balance.items() if n > 0}


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for a page without text."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    left_out = page.outermost(_forms_and_comments(page))
    blocks = [b for b in page.blocks if left_out[b[0]] is None]
    if not blocks:
        return ""
    apart = page.outermost(_set_apart(page, blocks))
    plain = [b for b in blocks if apart[b[0]] is None]
    if not plain:
        apart, plain = page.outermost(set()), blocks
    scores = path_scores([page.paths[e] for e, _ in plain], [text for _, text in plain])
    threshold = 0.5 * float(np.std(list(scores.values())))
    content = {path for path, score in scores.items() if score >= threshold}
    around, is_article = _article(page, plain, content)
    in_article = page.outermost({around})

    on_path: Counter[int] = Counter()
    for element, text in plain:
        on_path[page.paths[element]] += len(text)
    main_path = max(content, key=lambda path: (on_path[path], path))
    # A name like clutter's halves a score.
    named = [b for b in blocks if apart[b[0]] is not None and in_article[b[0]] is not None]
    prose = _prose_apart(page, named, apart, max(2 * threshold, 0.5 * scores[main_path]))

    def belongs(element: int) -> bool:
        inside = in_article[element] is not None
        if apart[element] is not None:
            return inside and apart[element] in prose
        return inside or (not is_article and page.paths[element] in content)

    return "\n".join(text for element, text in blocks if belongs(element))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text, in place of the html, and ``n_chars``.

    Null and empty pages give an empty text. Broken markup is read as far as it goes. Each row is
    read for itself, so repeated rows give equal texts and an empty table an empty result. Input
    columns named like a result are replaced.
    """
    ship_code()
    extract = F.udf(main_text, "string", useArrow=True)
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*kept, extract(F.col(html_col)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
