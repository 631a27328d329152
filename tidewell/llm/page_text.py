"""Main text of web pages: every text block is labelled by a network that reads the whole page.

The network learns from pages whose markup names their article. So that it also knows pages built
in other ways, training pages get further blocks and other container names in random places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.block_labeller import SequenceLabeller
from tidewell.llm.common import drawn, read_table

#: Markup: comments, elements without text of their own, declarations, and tags. A tag or declaration
#: ends before the next ``<`` outside quotes or is text, so no part of a broken page is read again and again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|textarea|svg|select)\b.*?(?:</\1\s*>|\Z)|<[!?][^<>]*+>"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^<>\"'])*+)>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
PATH_SIZE, WORD_SIZE = 96, 24
#: Elements open at once; deeper ones stand beside each other, as in browsers.
DEEPEST = 512

#: Containers of main text, and of what surrounds it, as pages commonly name them.
MAIN = ["article", "main", "div content", "div post", "div entry-content", "div article-body", "section story", "div main-content"]
AROUND = ["nav", "nav menu", "header", "header site-header", "footer", "footer site-footer", "aside", "aside sidebar",
          "div sidebar", "div widget related", "div ad", "div advert", "div ads banner", "div sponsored promo", "form",
          "form search", "form newsletter subscribe", "div cookie notice", "div cookie-banner consent", "div notice alert",
          "section comments", "div comments", "ol comment-list", "div comment", "ul breadcrumbs", "div share social",
          "div popup modal", "div menu", "div header", "div footer", "div disclaimer legal"]
#: Texts, made up, for training pages where the given ones have none.
PHRASES = ["Home", "Contact us", "All rights reserved.", "Read more", "The bridge across the river was opened on a bright morning.",
           "Few of those who came had seen the valley before, and fewer still had meant to stay the winter there."]
#: What main text is set in, besides paragraphs.
INSIDE = ["ul li", "ol li", "blockquote", "h2", "h3", "div", "pre", "table td", "figcaption"]


@dataclass
class Block:
    path: tuple[str, ...]  # each open element: its tag and its class, id and role
    text: str
    linked: float  # share of the text inside links


def blocks(html: str | None) -> list[Block]:
    """The texts between block-level tags, in page order, with references decoded and white space joined."""
    html, found, open_tags, parts, linked, at = html or "", [], [], [], 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(name for _, name in open_tags), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        text = html[at:m.start()]
        parts.append(text)
        if open_tags and open_tags[-1][0] == "a":
            linked += len(text)
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    break
        elif tag not in VOID and not m[4].endswith("/") and len(open_tags) < DEEPEST:
            names = " ".join(filter(None, (x for n in NAMES.findall(m[4]) for x in n))) if m[4] else ""
            open_tags.append((tag, f"{tag} {names.lower()}".strip()))
    parts.append(html[at:])
    close()
    return found


def _hashed(names: list[str], size: int) -> list[int]:
    return [crc32(n.encode("utf-8", "replace")) % size for n in names]


def vectors(page: list[Block], known: dict[tuple[str, ...], list[int]]) -> np.ndarray:
    """A row for each block: hashed names on its tag path, hashed words, length and links."""
    rows = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, block in zip(rows, page):
        where = known.get(block.path)
        if where is None:
            names = [part for name in block.path for word in name.split() for part in {word, *re.split(r"[-_]", word)}]
            where = known[block.path] = _hashed([n for n in names if n not in ("html", "body")], PATH_SIZE)
        row[where] = 1
        words = _hashed(block.text.split(), WORD_SIZE)
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = 3 * np.bincount(words, minlength=WORD_SIZE) / len(words)
        row[-2:] = min(2.0, len(block.text) / 200), block.linked
    return rows


def names_article(page: list[Block]) -> bool:
    return any(n.split()[0] in ("article", "main") for b in page for n in b.path)


def made_up_page(texts: list[str], draw: np.random.Generator) -> list[Block]:
    """A page that names its article, from any texts; the longer ones become the article."""
    ordered = sorted((str(t) for t in draw.choice(texts, 12)), key=len)
    return [Block(("html", "body", str(draw.choice(AROUND)), "p"), t, 0.0) for t in ordered[:4]] + [
        Block(("html", "body", "article", "p"), t, 0.0) for t in ordered[4:]]


def training_page(page: list[Block], draw: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A varied copy of a page whose markup names its article, with a label for each block."""
    main, made, labels = draw.choice(MAIN), [], []
    drawn = sorted(draw.choice(len(page), min(len(page), 12), replace=False))
    chosen = page[:8] + [page[k] for k in drawn if 8 <= k < len(page) - 3] + page[max(8, len(page) - 3):]
    texts = [b.text for b in page]

    def surround(outer: tuple[str, ...]) -> None:
        path = (*outer, str(draw.choice(AROUND)), *draw.choice(["p", "div", "li", "span", "h3"], draw.integers(0, 3)))
        for _ in range(draw.integers(1, 4)):
            text = str(draw.choice(texts))
            made.append(Block(path, text[:draw.integers(5, 400)], float(draw.choice([0.0, 0.0, 1.0]))))
            labels.append(0)

    for block in chosen:
        own = any(n.split()[0] in ("article", "main") for n in block.path)
        path = tuple(str(main) if n.split()[0] in ("article", "main") else n for n in block.path)
        if draw.random() < 0.15:
            surround(("html", "body") + ((str(main),) if own and draw.random() < 0.6 else ()))
        if own and draw.random() < 0.3:
            path = (*path[:-1], *str(draw.choice(INSIDE)).split())
        made.append(Block(path, block.text, block.linked))
        labels.append(int(own))
    return made, np.array(labels, np.float32)


def fit_labeller(pages: DataFrame, max_pages: int = 600) -> SequenceLabeller:
    """Learn from about ``max_pages`` pages, chosen by a hash of their id.

    Where fewer than 200 of them name their article, made-up pages with their texts fill up the rest.
    """
    model, draw, known = SequenceLabeller(PATH_SIZE + WORD_SIZE + 2), np.random.default_rng(1), {}
    total = pages.count()
    rows = pages.where(drawn(F.xxhash64("page_id"), max_pages, total)).select("page_id", "html").toLocalIterator()
    n_drawn, made, texts = 0, [], []
    for r in rows:
        n_drawn += 1
        page = blocks(r["html"])
        if names_article(page):
            made.append(training_page(page, draw))
        else:
            texts += [b.text for b in page[:20]]
    if total and not n_drawn:
        raise ValueError(f"none of {total} pages was drawn to learn from")
    while len(made) < 200:
        made.append(training_page(made_up_page(texts or PHRASES, draw), draw))
    model.fit([vectors(page, known) for page, _ in made], [labels for _, labels in made])
    return model


def extract_text(pages: DataFrame, model: SequenceLabeller) -> DataFrame:
    """(page_id, url, text, n_chars) of every page: its main blocks, one a line. Null html is empty."""
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple[str, ...], list[int]] = {}
        for b in batches:
            found = [blocks(h) for h in b["html"]]
            texts = [""] * len(found)
            order = sorted((k for k in range(len(found)) if found[k]), key=lambda k: len(found[k]))
            while order:  # pages of like length go through the network together
                size = max(1, min(256, 20_000 // len(found[order[0]])))
                group, order = order[:size], order[size:]
                for k, p in zip(group, model.scores([vectors(found[k], known) for k in group])):
                    texts[k] = "\n".join(x.text for x, chance in zip(found[k], p) if chance >= 0.5)
            if len(known) > 100_000:
                known.clear()
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extracted, f"page_id {id_type}, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, fit_labeller(pages))
