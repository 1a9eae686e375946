"""Main text of web pages by boosted trees over the page's elements.

Each block element is described by its size, link share and depth, its siblings, and the words of its tag
and attributes and of those around it. Trees give the odds that it belongs to the main text; the best
consistent choice over the whole page decides: inside a removed element all is removed, and main text
starts once on the way down.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docshape.llm.training_pages import training_page
from docshape.llm.trees import Trees, train

#: Made-up pages that the trees are trained on.
TRAINING_PAGES = 500

_BLOCKS = """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
h5 h6 header html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption""".split()
#: Elements whose content is no text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button", "object", "head"}
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the same group ends, unless a container lies between.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "nav", "header", "footer", "form", "body", "blockquote"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Beginnings of attribute words that tell elements apart.
_STEMS = """nav menu foot copyright head masthead side widget relat ad ads advert sponsor promo banner cookie consent notice popup modal
comment repl respond share social newsletter subscri search login breadcrumb form article content post entry story text main body""".split()
_TAGS = "nav header footer aside form article main section div p li ul h1 h2 h3 blockquote table td".split()


class _Page:
    """Block elements in page order, and the runs of text between their borders."""

    def __init__(self, source: str):
        self.tag, self.parent, self.names, self.main = ["html"], [-1], [""], [False]
        self.runs: list[tuple[int, str]] = []
        self.links, self.text = [0], [0]
        stack, open_, pieces, hidden, link, at = ["html"], [0], [], [], 0, 0
        linked, marked = 0, False

        def begin(tag: str, names: str, main: bool) -> None:
            self.parent.append(open_[-1])
            open_.append(len(self.tag))
            self.tag.append(tag)
            self.names.append(names)
            self.main.append(main)
            self.links.append(0)
            self.text.append(0)

        def end_run() -> None:
            nonlocal linked, marked
            if pieces:
                size, text = sum(map(len, pieces)), " ".join(html.unescape("".join(pieces)).split())
                loose = bool(text) and self.tag[open_[-1]] in ("html", "body")
                if loose:
                    # Text straight in the page is a paragraph of its own.
                    for counts, n in ((self.text, size), (self.links, linked)):
                        counts[open_[-1]] -= n
                    begin("p", "", marked)
                    self.text[-1], self.links[-1] = size, linked
                if text:
                    self.runs.append((open_[-1], text))
                if loose:
                    open_.pop()
                pieces.clear()
            linked, marked = 0, False

        def add(text: str) -> None:
            nonlocal linked
            if not hidden and text:
                linked += len(text) * (link > 0)
                pieces.append(text)
                self.text[open_[-1]] += len(text)
                self.links[open_[-1]] += len(text) * (link > 0)

        def close(name: str) -> None:
            nonlocal link
            while True:
                last = stack.pop()
                if last in _BLOCKS:
                    end_run()
                    open_.pop()
                elif last in _HIDDEN and hidden:
                    hidden.pop()
                link -= last == "a"
                if last == name:
                    return

        while found := _TAG.search(source, at):
            add(source[at:found.start()])
            at = found.end()
            ends, name, rest = (found[i] or found[i + 3] or "" for i in (1, 2, 3))
            name = name.lower()
            if not name:
                continue
            if ends:
                if name in stack[1:]:
                    close(name)
                continue
            if name == "br":
                add(" ")
            if name in _VOID:
                continue
            closes = _ENDS.get(name) or ({"p"} if name in _BLOCKS else set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i] in closes:
                    while len(stack) > i:
                        close(stack[-1])
                    break
                if stack[i] in _CONTAINERS:
                    break
            if name in _RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            stack.append(name)
            link += name == "a"
            if name in _HIDDEN:
                hidden.append(name)
            elif name in _BLOCKS:
                end_run()
                begin(name, " ".join(_NAMES.findall(rest)).lower(), "data-main" in rest)
            else:
                marked |= "data-main" in rest
        add(source[at:])
        end_run()

    def features(self) -> np.ndarray:
        n = len(self.tag)
        parent = np.array(self.parent)
        text, links, inside, depth = np.array(self.text, float), np.array(self.links, float), np.ones(n), np.zeros(n)
        siblings, place = np.bincount(parent[1:], minlength=n), np.zeros(n)
        seen = np.zeros(n)
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
            place[i] = seen[parent[i]]
            seen[parent[i]] += 1
        for i in range(n - 1, 0, -1):
            text[parent[i]] += text[i]
            links[parent[i]] += links[i]
            inside[parent[i]] += inside[i]
        own = np.array([_described(t, c) for t, c in zip(self.tag, self.names)])
        # What surrounds an element: the nearest one above whose tag or attributes tell its purpose.
        telling = np.r_[:_TAGS.index("div"), len(_TAGS):own.shape[1]]
        above = np.zeros_like(own)
        for i in range(1, n):
            above[i] = own[parent[i]] if own[parent[i]][telling].any() else above[parent[i]]
        up = np.maximum(parent, 0)
        numbers = np.stack([np.log1p(text), links / np.maximum(text, 1), np.log1p(text / inside), np.log1p(inside), depth, place,
                            siblings[up], text / np.maximum(text[up], 1), text / max(text[0], 1)], 1)
        return np.hstack([numbers, own, above]).astype(np.float32)


@lru_cache(maxsize=10_000)
def _described(tag: str, names: str) -> np.ndarray:
    """Which tag it is, and which stems its attribute words begin with; very short stems are whole words."""
    words = re.findall(r"[a-z]+", names)
    stems = [any(w == s or len(s) > 3 and w.startswith(s) or s in ("nav", "foot", "side") and w.startswith(s) for w in words) for s in _STEMS]
    # Rare words are learned through what they have in common: they name something beside the main text, or the text itself.
    content = _STEMS.index("article")
    return np.array([tag == t for t in _TAGS] + stems + [any(stems[:content]), any(stems[content:])])


def _chosen(page: _Page, odds: np.ndarray) -> np.ndarray:
    """Whether each element's own text is main text, by the likeliest consistent choice.

    An element is around the main text, in it, or removed. Around may turn into any on the way down, main
    text only into removed, and removed into nothing else.
    """
    n, yes, no = len(odds), -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    best = np.stack([no, yes, no], 1)
    for i in range(n - 1, 0, -1):
        around, main, removed = best[i]
        best[page.parent[i]] += max(around, main, removed), max(main, removed), removed
    state = np.zeros(n, int)
    for i in range(1, n):
        low = state[page.parent[i]]
        state[i] = low + int(np.argmax(best[i][low:]))
    return state == 1


def train_extractor(pages: int = TRAINING_PAGES) -> Trees:
    """Trees fitted on made-up pages of many layouts."""
    made = [_Page(training_page(seed)) for seed in range(pages)]
    return train(np.concatenate([p.features() for p in made]), np.concatenate([np.array(p.main, float) for p in made]))


def extract(trees: Trees, sources: list[str]) -> list[str]:
    """Main text of each page: its blocks in page order, one line each."""
    pages = [_Page(s) for s in sources]
    if not pages:
        return []
    odds = trees.log_odds(np.concatenate([p.features() for p in pages]))
    ends = np.cumsum([len(p.tag) for p in pages])
    texts = []
    for page, end in zip(pages, ends):
        chosen = _chosen(page, odds[end - len(page.tag):end])
        texts.append("\n".join([text for node, text in page.runs if chosen[node]]))
    return texts


def main_text(source: Column, trees: Trees) -> Column:
    """The article of a page's whole HTML, without menus, notices, adverts, forms and reader comments.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    line breaks. Null, empty and textless pages give the empty text; markup that is cut off ends with the page.
    """

    @F.arrow_udf("string")
    def extracted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts: list[str] = []
            for at in range(0, len(column), 100):
                texts += extract(trees, [v or "" for v in column.slice(at, 100).to_pylist()])
            yield pa.array(texts, pa.string())

    return extracted(source)
