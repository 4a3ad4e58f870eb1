"""The main text of web pages, chosen block by block with boosted trees.

A page is read into a tree of its block elements. For each block the trees see how much text it and
its subtree hold, how much of that is links or punctuation, how deep it lies, where it stands among
its siblings, and what its tag, class, id and role, and those of its ancestors, have meant in the
training pages. Their log-odds are decoded over the whole tree: within a dropped block nothing is
kept, within a kept one only what speaks against itself is dropped, and of all such choices the one
with the highest sum is taken.

The model is fitted once per process on ``TRAINING_PAGES`` pages written from the layouts below, so
it needs no labelled pages and costs the same for any input.

Null and empty pages, and pages without any text that looks like an article, give an empty text.
Unclosed and stray tags are handled as browsers do for common cases. Repeated rows are alike.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.boosted_trees import BoostedTrees, fit

TRAINING_PAGES = 500
# A tag that has not ended where another one begins is text. So no place is read more than a few times.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<!?(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?]")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr doctype".split())
UNSEEN = set("script style noscript template title textarea select option button svg math iframe object canvas".split())
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
# An element that ends an open one of its own kind, up to the nearest of these.
ENDS_OWN_KIND = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}


@dataclass
class Page:
    """Block elements in page order, and the page's text cut at block edges."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)  # tag, then parts of class, id and role
    parts: list[str] = field(default_factory=list)  # data-part, which only training pages have
    texts: list[tuple[int, str]] = field(default_factory=list)  # block and text
    linked: list[int] = field(default_factory=list)  # characters within links, by block


def read_page(source: str) -> Page:
    page, stack, run, links, at, opened = Page(), [], [], 0, 0, Counter()

    def open_block(tag: str, attributes: str) -> None:
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        words = NAME_PART.findall(" ".join(values.get(k, "") for k in ("class", "id", "role"))) if values else ()
        page.parents.append(stack[-1][1] if stack else -1)
        page.depths.append(len(stack))
        page.names.append((f"<{tag}>", *(w.lower() for w in words)))
        page.parts.append(values.get("data-part", ""))
        page.linked.append(0)
        stack.append((tag, len(page.parents) - 1))
        opened[tag] += 1

    def close_run() -> None:
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                page.texts.append((stack[-1][1], text))
            run.clear()

    def close(tag: str, within: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
            if stack[i][0] == tag:
                close_run()
                opened.subtract(name for name, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    def read_text(text: str) -> None:
        if text:
            run.append(text)
            if links:
                page.linked[stack[-1][1]] += len(text)

    open_block("page", "")
    while found := MARKUP.search(source, at):
        read_text(source[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "a":
                links = 0
            elif tag not in INLINE:
                close(tag)
        elif tag in UNSEEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag in INLINE:
            if tag == "a":
                links = 1
            elif tag == "br":
                run.append(" ")
        elif tag not in EMPTY:
            close_run()
            links = 0
            if tag in ENDS_PARAGRAPH:
                close("p", {"td", "th", "li", "div", "section", "article", "main", "aside", "body"})
            if tag in ENDS_OWN_KIND:
                close(tag, ENDS_OWN_KIND[tag])
            open_block(tag, found[3])
        elif tag == "hr":
            close_run()
    read_text(source[at:])
    close_run()
    return page


def describe(page: Page, meaning: dict[str, float]) -> np.ndarray:
    """A row of features for every block; meaning has the log-odds of tags and name parts."""
    count = len(page.parents)
    own, own_signs, blocks, children = [0] * count, [0] * count, [1] * count, [0] * count
    for block, text in page.texts:
        own[block] += len(text)
        own_signs[block] += len(PUNCTUATION.findall(text))
    below, signs, linked, place = own[:], own_signs[:], page.linked[:], [0] * count
    for i in range(1, count):
        place[i] = children[page.parents[i]]
        children[page.parents[i]] += 1
    for i in range(count - 1, 0, -1):
        up = page.parents[i]
        below[up] += below[i]
        signs[up] += signs[i]
        linked[up] += linked[i]
        blocks[up] += blocks[i]
    total, rows, against, speaking = below[0] + 1, [], [0.0] * count, [0.0] * count
    for i, names in enumerate(page.names):
        up = max(page.parents[i], 0)
        odds = [meaning.get(name, 0.0) for name in names]
        low, high = min(odds), max(odds)
        against[i], speaking[i] = min(against[up], low), max(speaking[up], high)
        text = below[i] + 1
        rows.append(
            (low, high, against[i], speaking[i], own[i], below[i], below[i] / total, min(linked[i] / text, 1.0), signs[i] / text,
             text / blocks[i], page.depths[i], place[i] / (children[up] or 1), children[up], children[i])
        )
    return np.array(rows)


def kept_blocks(page: Page, odds: np.ndarray) -> list[bool]:
    """The best consistent choice: kept blocks lie in one another, and dropped ones hold none."""
    count = len(page.parents)
    weight = [1.0] * count
    for block, text in page.texts:
        weight[block] += log1p(len(text))
    as_text, around = [o * w for o, w in zip(odds.tolist(), weight)], [0.0] * count
    for i in range(count - 1, 0, -1):
        up = page.parents[i]
        as_text[up] += max(as_text[i], 0.0)
        around[up] += max(as_text[i], around[i], 0.0)
    kept, open_ = [False] * count, [True] * count
    for i in range(count):
        up = page.parents[i]
        if up >= 0 and kept[up]:
            kept[i] = as_text[i] > 0
            open_[i] = False
        elif up < 0 or open_[up]:
            kept[i] = as_text[i] > 0 and as_text[i] >= around[i]
            open_[i] = not kept[i] and around[i] > 0
        else:
            open_[i] = False
    return kept


# Layouts of training pages: what sites call the parts of a page.
MAIN = ["article", "main", "div class=content", "div class=post-body", "div id=main-content", "section class=entry", "div class=article-text", "div class=story", "div role=main"]
OTHER = {
    "menu": ["nav", "ul class=menu", "div class=navigation", "div id=navbar", "div class=breadcrumbs", "nav class=main-menu"],
    "header": ["header", "div id=header", "div class=site-header", "div class=masthead", "div class=top-bar"],
    "footer": ["footer", "div id=footer", "div class=site-footer", "div class=copyright", "footer class=page-footer"],
    "sidebar": ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related", "aside class=side-column"],
    "notice": ["div class=cookie-notice", "div id=consent", "div class=banner", "div class=popup", "div class=notice", "div role=alert"],
    "advert": ["div class=ad", "div class=advert", "div class=sponsored", "div id=ads", "div class=promo", "aside class=advertisement", "section class=ad-box"],
    "form": ["form", "div class=newsletter", "form class=search", "div class=subscribe", "div class=login"],
    "comments": ["div class=comments", "section id=comments", "div class=comment-list", "ol class=discussion", "div class=reply", "section class=reader-comments"],
    "share": ["div class=share", "ul class=social", "div class=tags"],
}
SYLLABLES = "an be con de er for ga he in jo ka le mi no on pa re st ti un ve wa".split()


def _write_page(draw: random.Random) -> str:
    """A made-up page whose parts are marked as text or not."""

    def sentence(most: int) -> str:
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(1, most))]
        return " ".join(words).capitalize() + draw.choice([".", ".", ".", "", "?", "!"])

    def prose(least: int, most: int) -> str:
        return " ".join(sentence(18) for _ in range(draw.randint(least, most)))

    def element(opening: str, inner: str, part: str) -> str:
        return f"<{opening} data-part={part}>{inner}</{opening.split()[0]}>"

    def other(kind: str) -> str:
        links = "".join(f"<li><a href=/x>{sentence(3)}</a></li>" for _ in range(draw.randint(2, 9)))
        plain = draw.choice([prose(1, 4), f"<p>{prose(1, 3)}</p>", f"<div>{prose(1, 2)}</div>"])
        inner = {
            "menu": f"<ul>{links}</ul>",
            "sidebar": draw.choice([f"<h3>{sentence(3)}</h3><ul>{links}</ul>", plain]),
            "form": f"<label>{sentence(4)}</label><input name=q>{draw.choice(['', plain])}",
            "comments": "".join(f"<div class={draw.choice(['comment', 'reply', 'text', 'message'])}><p>{prose(1, 5)}</p></div>" for _ in range(draw.randint(1, 6))),
            "share": f"<ul>{links}</ul>",
            "footer": draw.choice([plain, f"&copy; {sentence(3)} &middot; {prose(1, 2)}", links]),
        }.get(kind, plain)
        return element(draw.choice(OTHER[kind]), inner, "other")

    def some(kinds: list[str], chance: float) -> str:
        return "".join(other(kind) for kind in kinds if draw.random() < chance)

    blocks = [f"<h1>{sentence(9)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(int(draw.paretovariate(0.9)) + draw.randint(0, 4) if draw.random() < 0.97 else 40):
        blocks.append(
            draw.choices(
                [f"<p>{prose(1, 12)}</p>", f"<p><b>{prose(1, 2)}<br>", f"<h2>{sentence(6)}</h2>", f"<ul><li>{sentence(9)}</li><li>{prose(1, 2)}</li></ul>",
                 f"<blockquote>{prose(1, 3)}</blockquote>", f"<div>{prose(1, 6)}</div>", f"<p>{sentence(3)}</p>"],
                [12, 2, 2, 1, 1, 1, 3],
            )[0]
        )
        if len(blocks) > 60:
            break
    if draw.random() < 0.2:
        blocks.insert(draw.randint(0, len(blocks)), other(draw.choice(["advert", "share", "notice", "form", "sidebar"])))
    if draw.random() < 0.2:
        blocks.append(other("comments"))
    text = element(draw.choice(MAIN), "".join(blocks), "text")
    before = some(["header", "menu", "notice", "advert", "sidebar"], 0.5)
    after = some(["share", "comments", "advert", "sidebar", "form", "notice", "footer"], 0.45)
    body = before + text + after
    for _ in range(draw.randint(0, 2)):
        body = f"<div class={draw.choice(['wrapper', 'container', 'row', 'page', 'layout'])}>{body}</div>"
    return f"<html><head><title>{sentence(5)}</title></head><body>{body}</body></html>"


@lru_cache(1)
def trained_model(pages: int = TRAINING_PAGES) -> tuple[dict[str, float], BoostedTrees]:
    """The meaning of tags and name parts, and the trees, from made-up pages."""
    draw = random.Random(7)
    read = [read_page(_write_page(draw)) for _ in range(pages)]
    labels, seen = [], {}
    for page in read:
        own = []
        for parent, part, names in zip(page.parents, page.parts, page.names):
            own.append(part == "text" if part else parent >= 0 and own[parent])
            for name in set(names):
                yes, no = seen.get(name, (0, 0))
                seen[name] = (yes + own[-1], no + (not own[-1]))
        labels += own
    # Names seen a few times only stay near 0, so that the trees learn to do without them.
    meaning = {name: float(np.log((yes + 3) / (no + 3))) for name, (yes, no) in seen.items()}
    return meaning, fit(np.concatenate([describe(page, meaning) for page in read]), np.array(labels, float))


def main_texts(sources: list[str], meaning: dict[str, float], trees: BoostedTrees) -> list[str]:
    """The main text of each page."""
    pages = [read_page(source) for source in sources]
    odds = trees.log_odds(np.concatenate([describe(page, meaning) for page in pages])) if pages else np.empty(0)
    texts, first = [], 0
    for page in pages:
        kept = kept_blocks(page, odds[first : first + len(page.parents)])
        first += len(page.parents)
        texts.append("\n".join(text for block, text in page.texts if kept[block]))
    return texts


def extract_text(df: DataFrame, column: str = "html") -> DataFrame:
    """Replace the column of pages by ``text``, their main text."""
    meaning, trees = trained_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                rows = batch.slice(first, 200)
                texts = main_texts([source or "" for source in rows.column(column).to_pylist()], meaning, trees)
                rows = rows.drop_columns([column])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    rest = df.drop("text") if column != "text" else df
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest.schema.fields if f.name != column)
    return rest.mapInArrow(extract, f"{fields}text string")


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
