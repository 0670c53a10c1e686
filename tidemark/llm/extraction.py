"""The main text of web pages, by a template learned from each host's pages.

Pages are read as trees of block elements with their texts as leaves. Every page of a host is
aligned with the host's reference page by simple tree matching: equal root tags, and the best
alignment in order of the children below them. A text that is the same at its place in nearly all
pages belongs to the template; places with varying texts are content. Elements that declare
themselves menus, notices, comments and so on vary as well and are left out by tag, role or class.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""", re.DOTALL)

# Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
# Elements that never hold main text. A header may, inside an article, and a form if the page is one.
LEFT_OUT = set("nav aside button select dialog menu svg math template noscript object canvas audio video head datalist".split())
# Names in a class, id or role that mark what is left out: one of these words, alone or between hyphens.
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
MARKS = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal"""
    r"""|newsletter|subscri\w+|sidebar|side-bar|complementary|nav\w*|menu|breadcrumbs?|pagination|pager|share|sharing|social|related"""
    r"""|recommend\w*|comments?|disqus|replies|footer|masthead|contentinfo|search)(?![a-z])""",
    re.IGNORECASE,
)
# Names that say what else is on the page, such as has-sidebar or comments-open.
LAYOUT = re.compile(r"(?:no|has|with|without|content)[-_].*sidebar.*|(?:no|has|with|without)[-_].*|.*[-_](?:open|closed|enabled|disabled)", re.IGNORECASE)
MAIN = re.compile(r"""role\s*=\s*["']?main\b""", re.IGNORECASE)
# An end tag is implied where one of these follows an open one of the same group.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"tbody", "thead", "tfoot"}]

# A text belongs to the template if so large a share of at least so many pages has it at its place.
SHARE, PAGES = 0.9, 4

# Elements nested deeper than this add their texts to the one at this depth.
DEPTH = 200


def marked(attributes: str) -> bool:
    """Whether a class, id or role names something other than main text."""
    names = (name for found in NAMES.findall(attributes) for name in "".join(found).split())
    return any(MARKS.search(name) and not LAYOUT.fullmatch(name) for name in names)


class Node:
    """A block element: ``parts`` are nodes and texts; ``shape`` and ``size`` describe the tree below."""

    __slots__ = ("main", "parts", "shape", "size", "tag")

    def __init__(self, tag: str, main: bool = False):
        self.tag, self.main, self.parts = tag, main, []

    def close(self) -> None:
        nodes = [p for p in self.parts if isinstance(p, Node)]
        for node in nodes:
            node.close()
        self.size = 1 + sum(p.size if isinstance(p, Node) else 1 for p in self.parts)
        self.shape = hash((self.tag, *[p.shape if isinstance(p, Node) else 0 for p in self.parts]))


def parse(page: str) -> Node:
    """The tree of a page without what is left out. Text and unclosed elements end with the page."""
    root = Node("html")
    stack, text, at, n_articles = [(root, True)], [], 0, 0

    def flush() -> None:
        if text:
            block = " ".join("".join(text).split())
            text.clear()
            if block and stack[-1][1]:
                stack[-1][0].parts.append(block)

    def pop(to: int) -> None:
        nonlocal n_articles
        n_articles -= sum(node.main for node, _ in stack[to:])
        del stack[to:]

    while found := TAG.search(page, at):
        if found.start() > at and stack[-1][1]:
            text.append(html.unescape(page[at : found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if tag in RAW and not found[1]:
            end = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS or tag in LEFT_OUT:
            flush()
            if found[1]:
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0].tag == tag), None)
                if place:
                    pop(place)
                continue
            above = stack[-1][0].tag
            if len(stack) > 1 and (above == "p" or any(tag in group and above in group for group in SIBLINGS)):
                pop(len(stack) - 1)
            if tag in ("hr", "html", "body"):
                continue
            main = tag in ("article", "main") or bool(MAIN.search(found[3]))
            out = tag in LEFT_OUT or tag == "footer" or (tag == "header" and not n_articles) or bool(found[3] and marked(found[3]))
            deep = len(stack) > DEPTH
            node, shown = Node(tag, main), stack[-1][1] and not out and not (deep and tag == "form")
            if shown and deep:
                node.parts = stack[-1][0].parts
            elif shown:
                stack[-1][0].parts.append(node)
            stack.append((node, shown))
            n_articles += main
    if stack[-1][1]:
        text.append(html.unescape(page[at:]))
    flush()
    _drop_forms(root)
    root.close()
    return root


def _drop_forms(root: Node) -> None:
    """Remove forms, but for one around the page: it holds the article or, if there is none, most of the text."""

    def holds(node: Node) -> tuple[int, bool]:
        length, main = 0, node.main
        for part in node.parts:
            n, m = holds(part) if isinstance(part, Node) else (len(part), False)
            length, main = length + n, main or m
        if node.tag == "form":
            forms[id(node)] = length, main
        return length, main

    def prune(node: Node) -> None:
        node.parts = [p for p in node.parts if not (isinstance(p, Node) and p.tag == "form") or around(*forms[id(p)])]
        for part in node.parts:
            if isinstance(part, Node):
                prune(part)

    forms: dict[int, tuple[int, bool]] = {}
    whole, any_main = holds(root)
    around = lambda length, main: main or (not any_main and 2 * length > whole)
    if forms:
        prune(root)


def leaves(node: Node, inside: bool = True) -> Iterator[tuple[str, bool]]:
    """The texts of a tree in order, and whether each is inside an element that holds main text."""
    for part in node.parts:
        if isinstance(part, Node):
            yield from leaves(part, inside or part.main)
        else:
            yield part, inside


def match(a: Node, b: Node, at_a: int, at_b: int, pairs: list[tuple[int, int]] | None, known: dict | None = None) -> int:
    """The size of the best alignment of two trees; adds the places of aligned texts to ``pairs``.

    The size depends on the shapes of the trees only; ``known`` holds those found so far.
    """
    if a.tag != b.tag:
        return 0
    known = {} if known is None else known
    if pairs is None:
        if a.shape == b.shape:
            return a.size
        if (a.shape, b.shape) in known:
            return known[a.shape, b.shape]
    x, y = a.parts, b.parts
    shapes_x, shapes_y = ([p.shape if isinstance(p, Node) else 0 for p in parts] for parts in (x, y))
    if pairs is not None:
        from_a, from_b = (list(accumulate(map(_n_texts, parts), initial=at)) for parts, at in ((x, at_a), (y, at_b)))

    def size(p: Node | str, q: Node | str) -> int:
        if isinstance(p, Node) and isinstance(q, Node):
            return match(p, q, 0, 0, None, known)
        return int(not isinstance(p, Node) and not isinstance(q, Node))

    def align(i: int, j: int) -> None:
        if isinstance(x[i], Node) and isinstance(y[j], Node):
            match(x[i], y[j], from_a[i], from_b[j], pairs, known)
        elif not isinstance(x[i], Node) and not isinstance(y[j], Node):
            pairs.append((from_a[i], from_b[j]))

    # Children of equal shape at either end align with each other in a best alignment.
    low, n, m = 0, len(x), len(y)
    while low < min(n, m) and shapes_x[low] == shapes_y[low]:
        low += 1
    while n > low and m > low and shapes_x[n - 1] == shapes_y[m - 1]:
        n, m = n - 1, m - 1
    total = 1 + sum(size(p, p) for p in (*x[:low], *x[n:]))
    kinds = dict(zip(shapes_y[low:m], y[low:m], strict=True))
    number = {shape: i for i, shape in enumerate(kinds)}
    columns = np.array([number[s] for s in shapes_y[low:m]], int)
    gains, row, moves = {}, np.zeros(m - low + 1, np.int64), []
    for i in range(low, n):
        if shapes_x[i] not in gains:
            gains[shapes_x[i]] = np.array([size(x[i], q) for q in kinds.values()], np.int64)[columns] if len(columns) else columns
        new = np.zeros_like(row)
        np.maximum.accumulate(np.maximum(row[1:], row[:-1] + gains[shapes_x[i]]), out=new[1:])
        if pairs is not None:
            # Two bits a cell: whether it equals the one above, and the one to its left.
            moves.append((np.packbits(new == row), np.packbits(np.diff(new, prepend=-1) == 0)))
        row = new
    total += int(row[-1])
    if pairs is None:
        known[a.shape, b.shape] = total
        return total
    bit = lambda bits, at: bits[at >> 3] >> (7 - (at & 7)) & 1
    chosen, i, j = [], n - low, m - low
    while i and j:
        above, left = moves[i - 1]
        if bit(above, j):
            i -= 1
        elif bit(left, j):
            j -= 1
        else:
            i, j = i - 1, j - 1
            chosen.append((low + i, low + j))
    for i, j in [*((k, k) for k in range(low)), *reversed(chosen), *zip(range(n, len(x)), range(m, len(y)), strict=True)]:
        align(i, j)
    return total


def _n_texts(part: Node | str) -> int:
    return sum(map(_n_texts, part.parts)) if isinstance(part, Node) else 1


class References(dict):
    """Parsed reference pages by their markup."""

    def __missing__(self, page: str) -> tuple[Node, list[str]]:
        if len(self) >= 1000:
            self.clear()
        tree = parse(page)
        self[page] = tree, [text for text, _ in leaves(tree)]
        return self[page]


def _evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text of a reference page: on how many pages its place occurs, and holds the same text."""
    references, seen, same = References(), Counter(), Counter()

    def rows() -> pd.DataFrame:
        out = pd.DataFrame([(host, place, n, same[host, place]) for (host, place), n in seen.items()], columns=["host", "place", "seen", "same"])
        seen.clear()
        same.clear()
        return out

    for got in batches:
        for host, page, reference in zip(got["host"], got["page"], got["reference"], strict=True):
            tree, texts = references[reference]
            own, pairs = parse(page), []
            match(tree, own, 0, 0, pairs)
            found = [text for text, _ in leaves(own)]
            equal = [texts[i] == found[j] for i, j in pairs]
            # A copy of the reference tells nothing about what the host repeats.
            if 2 * sum(len(texts[i]) for (i, _), e in zip(pairs, equal, strict=True) if e) > sum(map(len, texts)):
                continue
            seen.update((host, i) for i, _ in pairs)
            same.update((host, i) for (i, _), e in zip(pairs, equal, strict=True) if e)
        if len(seen) > 100_000:
            yield rows()
    yield rows()


def main_text(page: str, reference: str | None, template: list[int], references: References) -> str:
    """The blocks of a page that are content, one a line."""
    tree = parse(page)
    blocks = list(leaves(tree, inside=False))
    dropped = set()
    if len(template):
        (known, texts), pairs, constant = references[reference], [], set(template)
        match(known, tree, 0, 0, pairs)
        dropped = {j for i, j in pairs if i in constant and texts[i] == blocks[j][0]}
    any_main = any(inside for _, inside in blocks)
    return "\n".join(text for i, (text, inside) in enumerate(blocks) if i not in dropped and (inside or not any_main))


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    references = References()
    for got in batches:
        columns = zip(got.pop("page"), got.pop("reference"), got.pop("template"), strict=True)
        yield got.assign(text=[main_text(p, r, () if t is None else t, references) for p, r, t in columns])


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The key, ``url`` and ``text`` of every row of ``pages``; the text is empty if there is none.

    A null page counts as empty. Hosts with few pages, and pages without host, have no template.
    Each host's reference is its page with the smallest key.
    """
    host = F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(page, F.lit("")).alias("page"), host.alias("host"))
    known = rows.filter("host is not null and page <> ''")
    references = stored(known.groupBy("host").agg(F.min_by("page", "key").alias("reference")), "reference-pages")
    evidence = known.join(references, "host").select("host", "page", "reference").mapInPandas(
        _evidence, "host string, place int, seen long, same long"
    )
    constant = (
        evidence.groupBy("host", "place")
        .agg(F.sum("seen").alias("seen"), F.sum("same").alias("same"))
        .filter((F.col("seen") >= PAGES) & (F.col("same") >= SHARE * F.col("seen")))
        .groupBy("host")
        .agg(F.collect_list("place").alias("template"))
    )
    wrappers = stored(references.join(constant, "host"), "page-templates")
    kind = pages.schema[key].dataType.simpleString()
    texts = rows.join(wrappers, "host", "left").select("key", "url", "page", "reference", "template")
    return texts.mapInPandas(_texts, f"key {kind}, url string, text string").withColumnRenamed("key", key)
