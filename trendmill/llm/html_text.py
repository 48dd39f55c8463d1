"""Main text of web pages: boosted trees judge every element, and the page's tree settles conflicts.

A page is read into a tree of block elements with their runs of text.  Each
element is described by its tag, the words in its class and id, its depth and
siblings, and how much text, links and markup lie below it.  Boosted trees give
its log odds of belonging to the article.  Decoding then picks the set of
elements with the highest total in which none stays without its ancestors.

No page comes with labels.  Training takes them from pages that say where their
article is (``article``, ``main`` or such a role or class).  It hides these signs
in every third page, so that the trees also learn from the shape of the text, and
puts another page's paragraphs into every third one as comments, notices and the
like, so that they learn not to go by the shape alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, boost
from .labelled import draw

# a quote opens a value only after an equals sign
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+")
_SPACE = re.compile(r"\s+")
_UNREAD = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "select", "object"}
_BLOCKS = set(
    "html head body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "dd", "dt", "td", "li"}
_BESIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "fieldset", "button"}
_MAIN = {"article", "main"}
#: A start tag of the first closes an open element of the others, as browsers do.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_MAIN_WORDS = {"article", "content", "main", "post", "entry", "story", "body", "text"}
_BESIDE_WORDS = set(
    "ad ads advert advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs header masthead footer sidebar aside "
    "widget related recommended share social comment comments reply replies disqus cookie consent notice alert popup modal overlay newsletter "
    "subscribe signup login search form toolbar pagination pager copyright legal disclaimer".split()
)


class Element:
    """A block element, or a run of text directly inside one (``tag`` empty)."""

    __slots__ = ("tag", "parent", "depth", "place", "children", "text", "main", "beside", "chars", "linked", "stops", "size")

    def __init__(self, tag: str, parent: int, depth: int, place: int):
        self.tag, self.parent, self.depth, self.place = tag, parent, depth, place
        self.children = self.chars = self.linked = self.stops = 0
        self.main = self.beside = False
        self.text = ""
        self.size = 1


def read_page(page: str) -> list[Element]:
    """All block elements and text runs of a page in document order, the root first."""
    elements = [Element("html", -1, 0, 0)]
    open_blocks, parts, linked, in_link, at = [0], [], 0, 0, 0

    def close_text() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if text:
            parent = open_blocks[-1]
            run = Element("", parent, elements[parent].depth + 1, elements[parent].children)
            run.text, run.chars, run.linked = text, len(text), min(linked, len(text))
            run.stops = text.count(". ") + text.count(", ") + text.endswith(".")
            elements[parent].children += 1
            elements.append(run)
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    while (match := _TAG.search(page, at)) is not None:
        if match.start() > at:
            read(page[at : match.start()])
        at = match.end()
        name = match[2]
        if not name:
            continue
        name = name.lower()
        if match[1]:
            if name == "a":
                in_link = 0
            elif name in _BLOCKS:
                close_text()
                for i in range(len(open_blocks) - 1, 0, -1):
                    if elements[open_blocks[i]].tag == name:
                        del open_blocks[i:]
                        break
        elif name in _UNREAD:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            in_link = 1
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close_text()
            in_link = 0
            if elements[open_blocks[-1]].tag == "p":
                open_blocks.pop()
            elif elements[open_blocks[-1]].tag in _CLOSES.get(name, ()):
                open_blocks.pop()
            parent = open_blocks[-1]
            element = Element(name, parent, elements[parent].depth + 1, elements[parent].children)
            elements[parent].children += 1
            if match[3]:
                words = {w.lower() for a in _ATTRIBUTE.findall(match[3]) for w in _TOKEN.findall("".join(a))}
                element.main, element.beside = not words.isdisjoint(_MAIN_WORDS), not words.isdisjoint(_BESIDE_WORDS)
            elements.append(element)
            if name != "hr":
                open_blocks.append(len(elements) - 1)
    if at < len(page):
        read(page[at:])
    close_text()
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.chars += element.chars
        parent.linked += element.linked
        parent.stops += element.stops
        parent.size += element.size
    return elements


def _features(elements: list[Element], hide: bool = False) -> list[tuple]:
    """One row per element; ``hide`` leaves out what tags and attributes say about the article's place."""
    whole = elements[0].chars + 1
    rows = []
    for e in elements:
        parent = elements[e.parent] if e.parent >= 0 else e
        tag, above = e.tag, parent.tag
        rows.append((
            e.depth, e.place, parent.children, e.place / (parent.children or 1), e.children, e.size,
            e.chars, e.chars / whole, e.chars / e.size, e.linked / (e.chars + 1), e.stops / (e.chars + 10), parent.chars / whole, parent.linked / (parent.chars + 1),
            tag in _TEXT, above in _TEXT, tag == "li" or above == "li",
            *((0,) * 6 if hide else (tag in _MAIN, tag in _BESIDE, e.main, e.beside, above in _MAIN or parent.main, above in _BESIDE or parent.beside)),
        ))
    return rows


def _signed_labels(elements: list[Element]) -> list[int] | None:
    """1 for elements that hold article text, by the page's own signs; None for a page without any."""
    inside = [False] * len(elements)
    outside = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        outside[i] = outside[e.parent] or e.tag in _BESIDE or e.beside
        inside[i] = inside[e.parent] or e.tag in _MAIN or (e.main and e.tag != "body")
    labels = [int(bool(e.text) and a and not b) for e, a, b in zip(elements, inside, outside)]
    if not any(labels):
        return None
    for i in range(len(elements) - 1, 0, -1):
        labels[elements[i].parent] |= labels[i]
    return labels


def _with_strangers(page: str, other: str, turn: int) -> str:
    """Put paragraphs of ``other`` into ``page`` inside an element named after something beside the article."""
    names = sorted(_BESIDE_WORDS)
    paragraphs = other.split("<p>")[2:5]
    ends = [m.end() for m in re.finditer("<body[^>]*>|</p>|</article>", page)]
    if not ends or not paragraphs:
        return page
    stranger = f'<div class="{names[turn % len(names)]}"><p>{"</p><p>".join(_TAG.sub(" ", p) for p in paragraphs)}</p></div>'
    at = ends[(0, -1, turn % len(ends))[turn % 3]]
    return page[:at] + stranger + page[at:]


def train(pages: list[str]) -> BoostedTrees:
    """Fit the trees on pages that mark their article."""
    rows, labels = [], []
    for i, page in enumerate(pages):
        elements = read_page(_with_strangers(page, pages[i - 1], i // 3) if i % 3 == 2 else page)
        signed = _signed_labels(elements)
        if signed:
            rows += _features(elements, hide=i % 3 == 1)
            labels += signed
    return boost(np.array(rows, dtype=np.float64).reshape(len(rows), 22), np.array(labels, dtype=np.float64))


def choose(elements: list[Element], log_odds: np.ndarray) -> list[str]:
    """Text runs of the best set of elements in which every element's ancestors stay too."""
    worth = log_odds.tolist()
    for i in range(len(elements) - 1, 0, -1):
        if worth[i] > 0:
            worth[elements[i].parent] += worth[i]
    stays, texts = [worth[0] > 0] + [False] * (len(elements) - 1), []
    for i, e in enumerate(elements):
        if i:
            stays[i] = stays[e.parent] and worth[i] > 0
        if stays[i] and e.text:
            texts.append(e.text)
    return texts


def fit_extractor(pages: DataFrame, max_pages: int = 800, max_chars: int = 100_000) -> BoostedTrees:
    """Train on about ``max_pages`` pages of up to ``max_chars`` characters, drawn by a hash of the page."""
    usable = pages.where(F.length("html").between(1, max_chars)).select("html")
    count = usable.count()
    drawn = draw(usable, "html", max_pages / max(1, count)).collect()
    if count and not drawn:
        raise ValueError(f"none of {count} usable pages was drawn for training")
    return train(sorted(r["html"] for r in drawn))


def extract_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """The article of each page: ``page_id``, ``url`` and ``text``, blocks joined by line breaks.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  White
    space within a block becomes one blank, character references are decoded.  A
    null or empty page, and one without an article, gives the empty text.
    """
    types = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 100):
                read = [read_page(p.as_py() or "") for p in batch.column("html").slice(at, 100)]
                odds = model.log_odds(np.array([row for elements in read for row in _features(elements)], dtype=np.float64))
                ends = np.cumsum([len(elements) for elements in read])
                texts += ["\n".join(choose(elements, odds[end - len(elements) : end])) for elements, end in zip(read, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {types[0]}, url {types[1]}, text string")
