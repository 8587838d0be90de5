"""Main text of web pages, by a graphical model over the page's tree.

The block elements of a page form a tree. Each is *main text*, *other* (menus, headers,
sidebars, notices, adverts, forms, comments, footers) or a *frame* around both. Potentials
say how well an element's own traits suit each label, and how well the labels of parent and
child go together. Sum-product message passing, upward from the leaves and then downward
from the root, turns them into the probability of each label given the whole page, so a
plain paragraph in a footer is told from the same paragraph in an article.

The potentials are learned from pages whose elements carry a ``data-label``;
:mod:`crosstally.llm.labelled_pages` makes such pages in many layouts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.labelled_pages import labelled_pages
from crosstally.llm.shared import blocks

LABELS = ("other", "main", "frame")
MAIN = LABELS.index("main")
N_FEATURES = 4096
BLOCK_BYTES = 8_000_000

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?][^>]*>", re.DOTALL)
_ATTRIBUTE = re.compile(r"(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style noscript template title textarea select button svg iframe object".split())
#: Elements that are part of the line around them; all others are blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn del em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of their own kind begins, up to the element that holds them.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}


@dataclass
class Page:
    """A page's block elements in page order, the parent before its children, and its pieces of text."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    labels: list[int] = field(default_factory=lambda: [-1])
    pieces: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=lambda: [0])


def parse_page(source: str) -> Page:
    """The tree of block elements. Missing and stray end tags are tolerated as browsers do."""
    page, stack, text = Page(), [0], []
    at, links = 0, 0

    def end_piece() -> None:
        if piece := " ".join("".join(text).split()):
            page.pieces.append((stack[-1], piece))
        text.clear()

    while at < len(source):
        match = _TAG.search(source, at)
        shown = html.unescape(source[at : match.start() if match else len(source)])
        if shown:
            text.append(shown)
            page.linked[stack[-1]] += len(shown) if links else 0
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        closing, tag = bool(match[1]), match[2].lower()
        if tag == "svg" and match[3].endswith("/"):
            continue  # empty; the other hidden elements can't close themselves
        if tag in HIDDEN and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
        elif closing:
            at_tag = next((i for i in range(len(stack) - 1, 0, -1) if page.tags[stack[i]] == tag), 0)
            end_piece()
            if at_tag:
                del stack[at_tag:]
                links = 0
        elif tag in VOID:
            end_piece()
        elif tag not in ("html", "head"):
            end_piece()
            ends, within = SIBLINGS.get(tag, ({"p"}, set()))
            for i in range(len(stack) - 1, 0, -1):
                if page.tags[stack[i]] in within:
                    break
                if page.tags[stack[i]] in ends:
                    del stack[i:]
                    break
            found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(match[3])}
            page.tags.append(tag)
            page.names.append(" ".join(found.get(a, "") for a in ("class", "id", "role")).lower())
            page.parents.append(stack[-1])
            page.labels.append(LABELS.index(found["data-label"]) if found.get("data-label") in LABELS else -1)
            page.linked.append(0)
            stack.append(len(page.tags) - 1)
            links = 0
    end_piece()
    return page


def _level(value: float, steps: tuple[float, ...]) -> int:
    return sum(value >= s for s in steps)


def features(page: Page) -> list[list[int]]:
    """The traits of every element, as places in the table of potentials."""
    size = len(page.tags)
    own, marks, children = [0] * size, [0] * size, [0] * size
    for node, piece in page.pieces:
        own[node] += len(piece)
        marks[node] += sum(piece.count(c) for c in ".,;:!?")
    whole, linked = own.copy(), page.linked.copy()
    for i in range(size - 1, 0, -1):
        whole[page.parents[i]] += whole[i]
        linked[page.parents[i]] += linked[i]
        children[page.parents[i]] += 1
    out = []
    for i, tag in enumerate(page.tags):
        parent = page.tags[page.parents[i]] if i else ""
        traits = [f"tag {tag}", f"tag {tag} in {parent}", f"own {_level(own[i], (1, 25, 80, 250))} {_level(marks[i], (1, 3))}"]
        traits += [f"all {_level(whole[i], (1, 60, 300, 1500))} {_level(linked[i] / max(whole[i], 1), (0.05, 0.35, 0.8))}"]
        traits += [f"children {_level(children[i], (1, 2, 5))} {tag}"]
        traits += [f"name {w}" for w in set(re.findall(r"[a-z]+", page.names[i]))]
        out.append([zlib.crc32(t.encode()) % N_FEATURES for t in traits])
    return out


class PageModel:
    """Potentials of elements (``weights``) and of parent-child pairs (``pairs``)."""

    def fit(self, pages: Iterable[str], steps: int = 150) -> PageModel:
        """Learn from pages whose elements carry a ``data-label``."""
        parsed = [parse_page(p) for p in pages]
        labels = np.concatenate([p.labels for p in parsed])
        rows, places, parents, _ = self._joined(parsed)
        known = labels >= 0
        truth = np.eye(len(LABELS))[np.maximum(labels, 0)] * known[:, None]
        linked = np.flatnonzero((parents >= 0) & known & known[np.maximum(parents, 0)])
        pairs = np.ones((len(LABELS), len(LABELS)))
        np.add.at(pairs, (labels[parents[linked]], labels[linked]), 1)
        # How much oftener than by chance a child has its label under a parent with its own.
        self.pairs = np.log(pairs * pairs.sum() / np.outer(pairs.sum(1), pairs.sum(0)))
        self.weights = np.zeros((N_FEATURES, len(LABELS)))
        square = np.full_like(self.weights, 1e-8)
        for _ in range(steps):
            scores = self._scores(rows, places, len(labels))
            chance = np.exp(scores - scores.max(1, keepdims=True))
            error = (chance / chance.sum(1, keepdims=True)) * known[:, None] - truth
            slope = np.stack([np.bincount(places, error[rows, k], N_FEATURES) for k in range(len(LABELS))], axis=1) / len(labels)
            slope += 1e-5 * self.weights
            square += slope**2
            self.weights -= 0.3 * slope / np.sqrt(square)
        return self

    @staticmethod
    def _joined(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pages' elements in one list: feature rows and places, parents, and each page's first element."""
        traits = [t for p in pages for t in features(p)]
        rows = np.repeat(np.arange(len(traits)), [len(t) for t in traits])
        first = np.r_[0, np.cumsum([len(p.tags) for p in pages])].astype(np.int64)
        parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + f) for p, f in zip(pages, first)])
        return rows, np.array([x for t in traits for x in t]), parents, first

    def _scores(self, rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(rows, self.weights[places, k], size) for k in range(len(LABELS))], axis=1)

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """Each element's label probabilities, by messages up and down all pages' trees at once."""
        rows, places, parents, first = self._joined(pages)
        belief = self._scores(rows, places, len(parents))
        depth = np.zeros(len(parents), dtype=np.int64)
        for i in np.flatnonzero(parents >= 0).tolist():
            depth[i] = depth[parents[i]] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        upward = np.zeros_like(belief)
        for level in levels[:0:-1]:
            upward[level] = np.logaddexp.reduce(self.pairs[None] + belief[level][:, None, :], axis=2)
            np.add.at(belief, parents[level], upward[level])
        for level in levels[1:]:
            above = belief[parents[level]] - upward[level]
            belief[level] += np.logaddexp.reduce(self.pairs[None] + above[:, :, None], axis=1)
        chance = np.exp(belief - belief.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        return np.split(chance, first[1:-1])

    def main_texts(self, sources: list[str | None]) -> list[str]:
        """The main text of each page: its blocks in page order, joined by one space."""
        pages = [parse_page(s or "") for s in sources]
        found = self.marginals(pages) if pages else []
        return [" ".join(text for node, text in p.pieces if m[node, MAIN] >= 0.5) for p, m in zip(pages, found)]


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Every page's main text: page_id, url, text.

    Character references are decoded and white space inside a block becomes one space. A NULL
    or empty page, and one without main text, gives an empty text. Rows are taken one by one,
    whatever their ``page_id``.
    """
    model = model or PageModel().fit(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html", BLOCK_BYTES):
            texts = pa.array(model.main_texts(block["html"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([block["page_id"], block["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
