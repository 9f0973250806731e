"""Main text of web pages: flat blocks of text, kept or dropped by a decision tree over their surroundings."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm.block_examples import BLOCKS

#: Elements whose text is never shown as such.
UNSEEN = "script style noscript template iframe object svg math canvas title textarea select button audio video"
#: Comments, unseen elements with their content, declarations and tags. What isn't closed reaches to the page's end.
MARKUP = re.compile(
    rf"<(?:!--.*?(?:--!?>|\Z)|({UNSEEN.replace(' ', '|')})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)|[!?][^>]*(?:>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""", re.S | re.I)
BLOCK_TAGS = frozenset((
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul label option").split())
#: Elements that any block element ends, and those that the next of their kind ends.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("li dt dd td th tr option".split())

MAIN_TAGS, OTHER_TAGS = frozenset(["main", "article"]), frozenset("nav aside footer menu dialog label legend".split())
#: Words in class, id and role that name the main text, or what surrounds it.
MAIN_NAMES = frozenset("article content entry main post story".split())
OTHER_NAMES = frozenset((
    "ad ads advert advertisement advertisements adverts advertising aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright disclaimer discussion disqus footer gdpr hidden legal login menu modal nav navbar navigation newsletter notice notices overlay pager"
    " pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription teaser teasers toolbar widget widgets").split())
BANNER_NAMES = frozenset("banner header masthead".split())
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
#: "no-sidebar" and "with-sidebar" tell of a page's arrangement, not of a block.
NAME_WORD = re.compile(r"(?:(?:no|has|with|without)[-_]+)?[a-z]+")


@dataclass(frozen=True)
class Place:
    """What the open elements say of a block: is it in the main text, in something else within or around that, or in a form?"""

    main: bool = False
    within: bool = False
    around: bool = False
    form: bool = False


@lru_cache(maxsize=10_000)
def inside(place: Place, tag: str, names: str, hidden: bool = False) -> Place:
    """The place within an element of ``place``, from its tag and its class, id and role."""
    if tag in ("html", "body"):
        return place
    words = set(NAME_WORD.findall(names.lower()))
    main = tag in MAIN_TAGS or bool(words & MAIN_NAMES)
    other = hidden or tag in OTHER_TAGS or bool(words & OTHER_NAMES)
    if (tag == "header" or words & BANNER_NAMES) and not (place.main or main):  # the article's own header has its title
        other = True
    return Place(place.main or (main and not other), place.within or (other and place.main), place.around or (other and not place.main), place.form or tag == "form")


@dataclass
class Block:
    place: Place
    heading: bool
    words: int
    linked: int
    text: str = ""


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page: text between the borders of block elements, white space as single blanks."""
    blocks: list[Block] = []
    open_elements, places, count = [""], [Place()], Counter()
    parts: list[str] = []
    link, linked, at = False, 0, 0

    def end_block() -> None:
        nonlocal linked
        if words := "".join(parts).split():
            blocks.append(Block(places[-1], open_elements[-1] in PARAGRAPHS - {"p"}, len(words), min(linked, len(words)), " ".join(words)))
        parts.clear()
        linked = 0

    def leave() -> str:
        places.pop()
        tag = open_elements.pop()
        count[tag] -= 1
        return tag

    def add(text: str) -> None:
        nonlocal linked
        parts.append(html.unescape(text))
        if link:
            linked += len(parts[-1].split())

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        _, ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not ending
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            if ending:
                while count[tag] and leave() != tag:
                    pass
                continue
            if open_elements[-1] in PARAGRAPHS:
                leave()
            while tag in ITEMS and open_elements[-1] in ITEMS and (tag == "tr" or open_elements[-1] != "tr"):
                leave()
            if tag != "hr":
                names = " ".join(NAMED.findall(attributes)) if attributes else ""
                places.append(inside(places[-1], tag, names, bool(attributes and HIDDEN.search(attributes))))
                open_elements.append(tag)
                count[tag] += 1
    add(page[at:])
    end_block()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block of a page: its place, its words and share of links, and those of its neighbours."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], np.float64).reshape(-1, 2)
    padded = np.concatenate([np.zeros((1, 2)), own, np.zeros((1, 2))])
    known = any(b.place.main for b in blocks)
    places = np.array([(b.place.main, b.place.within, b.place.around, b.place.form, b.heading, known) for b in blocks], np.float64).reshape(-1, 6)
    return np.concatenate([places, own, padded[:-2], padded[2:]], axis=1)


@dataclass(frozen=True)
class Split:
    """A node of the tree: rows whose ``feature`` is at most ``limit`` go left."""

    feature: int
    limit: float
    left: Split | bool
    right: Split | bool


def impurity(kept: np.ndarray) -> float:
    share = kept.mean()
    return len(kept) * share * (1 - share)


def grow(rows: np.ndarray, kept: np.ndarray, depth: int = 8) -> Split | bool:
    """A decision tree that tells kept rows from others, each split chosen for the least Gini impurity."""
    options = [(impurity(kept[low]) + impurity(kept[~low]), feature, limit) for feature in range(rows.shape[1])
               for values in [np.unique(rows[:, feature])] for limit in (values[1:] + values[:-1]) / 2 for low in [rows[:, feature] <= limit]]
    if not depth or kept.all() or not kept.any() or not options:
        return bool(kept.mean() >= 0.5)
    _, feature, limit = min(options)
    low = rows[:, feature] <= limit
    return Split(feature, float(limit), grow(rows[low], kept[low], depth - 1), grow(rows[~low], kept[~low], depth - 1))


def decide(tree: Split | bool, rows: np.ndarray) -> np.ndarray:
    """Which rows the tree keeps."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    low = rows[:, tree.feature] <= tree.limit
    kept = np.empty(len(rows), bool)
    kept[low], kept[~low] = decide(tree.left, rows[low]), decide(tree.right, rows[~low])
    return kept


def labelled_pages(table: str) -> Iterator[tuple[list[Block], list[bool]]]:
    """Blocks and labels of each page of a table like BLOCKS."""
    for page in table.strip().split("\n\n"):
        blocks, kept = [], []
        for label, path, words, linked in map(str.split, page.splitlines()):
            place = Place()
            for element in path.split(">"):
                tag, *names = re.split(r"[.#]", element)
                place = inside(place, tag, " ".join(names))
            blocks.append(Block(place, tag in PARAGRAPHS - {"p"}, int(words), int(linked)))
            kept.append(label == "1")
        yield blocks, kept


@cache
def train_tree(table: str = BLOCKS) -> Split | bool:
    pages = list(labelled_pages(table))
    return grow(np.concatenate([features(blocks) for blocks, _ in pages]), np.array([k for _, kept in pages for k in kept]))


def extract(pages: list[str | None], tree: Split | bool) -> list[str]:
    """The main text of each page, a line for each block."""
    found = [page_blocks(page or "") for page in pages]
    kept = iter(decide(tree, np.concatenate([np.zeros((0, 12)), *map(features, found)])).tolist())
    return ["\n".join([b.text for b in blocks if next(kept)]) for blocks in found]


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every whole page (page_id, url, html).

    Returns page_id, url, text and n_chars (code points). Blocks of text that
    belong to the article are joined by newlines; menus, page headers, footers,
    sidebars, notices, adverts, forms and comments are left out, as are scripts,
    styles and hidden elements. Character references are decoded. A page that is
    null, empty or without an article has the text ''. Repeated rows each give
    one. Other columns are ignored.
    """
    tree = train_tree()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = extract(rows.column("html").to_pylist(), tree)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(read, f"{kinds}, text string, n_chars long")
