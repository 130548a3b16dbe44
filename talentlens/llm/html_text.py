"""The main text of web pages, by a linear-chain conditional random field over text blocks.

A page is read as a sequence of leaf blocks, each with features of its ancestor tags, their
names and its text. The model labels the whole sequence at once, main text or not, by the
Viterbi algorithm. It is trained on labelled pages; `labels_from_markup` labels those pages
whose authors marked the article themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A quote only opens a value right after the equals sign.
_ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
#: Elements whose content is never text of the page come first; most of them need an end tag to hide anything.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|iframe|object|select|button)(?=[\s/>])" + _ATTRIBUTES + r"(?<!/)>.*?</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)(" + _ATTRIBUTES + r")>"
    r"|<[!?/][^>]*>", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ANCESTORS = frozenset("article main nav header footer aside form head title table ul ol li p h1 h2 h3 h4 pre blockquote figure "
                       "figcaption section dialog menu a".split())
#: Words in class, id or role that name parts around an article.
_AROUND = re.compile(r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|"
                     r"modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
                     r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold the whole page or article, whose names say what else is there.
_WHOLE = ("html", "body", "main", "article")
_MARKED = ("in article", "in main")


@dataclass
class Block:
    text: str
    features: list[str]


def leaf_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order; a null or empty page has none."""
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, bool]] = []
    pieces: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, _features(text, stack, linked)))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(text)
            if any(t == "a" for t, _ in stack[-3:]):
                linked += len(text)

    at = 0
    for m in _TOKEN.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[4] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
            if not m[3] and any(t == "p" for t, _ in stack[-4:]) and tag != "br":  # a block ends an open paragraph
                while stack.pop()[0] != "p":
                    pass
        if m[3]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _VOID and not m[5].endswith("/"):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[5])) if m[5] and tag not in _WHOLE else ""
            stack.append((tag, bool(names and _AROUND.search(names))))
    add(html[at:])
    close()
    return blocks


def _features(text: str, stack: list[tuple[str, bool]], linked: int) -> list[str]:
    found = {f"in {t}" for t, _ in stack if t in _ANCESTORS}
    if any(named for _, named in stack):
        found.add("named as around")
    found.add(f"length {min(8, len(text).bit_length())}")
    if 2 * linked > len(text):
        found.add("mostly links")
    if text[-1] in ".!?:;\"')”»。":
        found.add("ends a sentence")
    if "©" in text[:40]:
        found.add("copyright")
    return ["any", *sorted(found)]


@dataclass
class BlockModel:
    """Weights of each feature for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, blocks: list[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely sequence of labels, 1 for main text (Viterbi)."""
        (c00, c01), (c10, c11) = self.change.tolist()
        other, main, back = 0.0, 0.0, []
        for n, s in enumerate(self.scores(blocks)):
            if n == 0:
                other, main = 0.0, s
                continue
            from_other, from_main = other + c00 >= main + c10, other + c01 > main + c11
            back.append((0 if from_other else 1, 0 if from_main else 1))
            other, main = max(other + c00, main + c10), s + max(other + c01, main + c11)
        if not blocks:
            return []
        out = [int(main > other)]
        for step in reversed(back):
            out.append(step[out[-1]])
        return out[::-1]

    def text(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        return " ".join(b.text for b, label in zip(blocks, self.labels(blocks)) if label)


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> BlockModel:
    """Fits the model to labelled pages by gradient steps on the likelihood of their label sequences.

    Each page is learnt twice, the second time without the tags that mark an article, so
    that the other features carry pages whose authors did not use them. Without pages, no
    block counts as main text.
    """
    model = BlockModel()
    pages = [p for p in pages if p[0]]
    pages = pages + [([Block(b.text, [f for f in b.features if f not in _MARKED]) for b in blocks], labels) for blocks, labels in pages]
    squares: dict[str, float] = {}
    change_squares = np.full((2, 2), 1e-6)
    for _ in range(rounds if pages else 0):
        gradient: dict[str, float] = {}
        change = np.zeros((2, 2))
        for blocks, labels in pages:
            wrong, pairs = _surprise(model, blocks, labels)
            change += pairs
            for b, w in zip(blocks, wrong):
                for f in b.features:
                    gradient[f] = gradient.get(f, 0.0) + w
        for f, g in gradient.items():
            g = g / len(pages) - decay * model.weights.get(f, 0.0)
            squares[f] = squares.get(f, 1e-6) + g * g
            model.weights[f] = model.weights.get(f, 0.0) + rate * g / math.sqrt(squares[f])
        g = change / len(pages) - decay * model.change
        change_squares += g * g
        model.change += rate * g / np.sqrt(change_squares)
    return model


def _surprise(model: BlockModel, blocks: list[Block], labels: list[int]) -> tuple[list[float], np.ndarray]:
    """Label minus its expected value for each block and each pair of labels (forward and backward sums)."""
    potential = np.exp(model.change)
    emit = [np.array([1.0, math.exp(max(-30.0, min(30.0, s)))]) for s in model.scores(blocks)]
    forward = [emit[0] / emit[0].sum()]
    for e in emit[1:]:
        f = (forward[-1] @ potential) * e
        forward.append(f / f.sum())
    backward = np.ones(2)
    wrong, pairs = [0.0] * len(blocks), np.zeros((2, 2))
    for n in range(len(blocks) - 1, -1, -1):
        both = forward[n] * backward
        wrong[n] = labels[n] - both[1] / both.sum()
        if n:
            joint = forward[n - 1][:, None] * potential * (emit[n] * backward)
            pairs -= joint / joint.sum()
            pairs[labels[n - 1], labels[n]] += 1
            backward = potential @ (emit[n] * backward)
            backward /= backward.sum()
    return wrong, pairs


def labels_from_markup(blocks: list[Block]) -> list[int]:
    """1 for blocks inside an article element, unless they are in a part around the text."""
    around = {"in nav", "in footer", "in aside", "in form", "in dialog", "in menu", "named as around", "in head"}
    return [int("in article" in b.features and not around & set(b.features)) for b in blocks]


def train_on_marked_pages(pages: DataFrame, sample: int = 200) -> BlockModel:
    """A model from at most `sample` pages with an article element, chosen by a hash of page_id."""
    marked = pages.where(F.lower("html").contains("<article")).select("page_id", "html")
    # only keys are sorted; whole pages leave their tasks once they are chosen
    content = F.xxhash64("html")
    chosen = marked.select("page_id", content.alias("content")).orderBy(F.xxhash64("page_id"), "page_id", "content").limit(sample).collect()
    ids, contents = [r.page_id for r in chosen], [r["content"] for r in chosen]
    rows = marked.where(F.col("page_id").isin(ids) & content.isin(contents)).groupBy("page_id").agg(F.min("html").alias("html")).collect()
    return train([(blocks, labels_from_markup(blocks)) for blocks in map(leaf_blocks, (r.html for r in rows))])


def extract_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """page_id, url, text and n_chars for each row of `pages` (page_id, url, html; others are ignored).

    White space inside a block becomes one space, and blocks are joined by one space. A page
    without main text, or a null page, has an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url").cast(pa.string()), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_text(pages, train_on_marked_pages(pages))
