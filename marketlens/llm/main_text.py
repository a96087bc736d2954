"""Main text of web pages by wrapper induction.

Pages of a host come from a few templates. Pages with the same tree of elements
share one: text that stands at the same place on nearly all of them belongs to
the template, inside articles too, and what varies is content. A constant
heading belongs to the text that follows it. Copies of a page count once.

A page whose tree is rare on its host, say with one more list than the others,
is aligned with the host's templates by simple tree matching: the largest number
of elements that can be paired without crossing, parents with parents. What is
constant in the paired elements of the nearest template is template here, too.
Trees of any size are aligned, once for all pages that share them, and no
template is passed over unless it has too few elements in common to be the nearest. If less than half of a page's elements can be paired, its
template is the text that any of the host's templates or nearly all of its pages
have in an element of the same name. Elements that are menus, adverts,
forms and the like by their name are left out everywhere. Only where a page has
no template of its own does an element marked as the article decide that the
text outside it is none.

Every page takes part in the comparison, with checksums of its blocks of text;
pages themselves are read in place and not shuffled by host unless there are too
many templates to send them to all tasks.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.components import materialized

#: Share of the pages of a template on which a block of text is the same, and the fewest pages
#: that can tell.
CONSTANT_SHARE, LEAST_PAGES = 0.9, 3

#: Templates are sent to all tasks up to this number, about 1 kB each.
MAX_SENT_TEMPLATES = 20_000

#: Rare trees and templates of a host that one group aligns; larger hosts have more groups.
ALIGNED_TOGETHER = 500

#: Elements that make up the tree.
CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl table figure"
    " blockquote details dialog fieldset menu".split()
)
#: Elements that begin and end a block of text, besides the containers.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address hr summary center".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements whose content is no text of the page.
SKIPPED = frozenset(
    "head title script style noscript template svg iframe object textarea select button".split()
)
#: Containers that never hold content.
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
#: Words in an element's class, id or role that tell of boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer footer login menu modal nav navbar navigation newsletter notice
    pagination popup promo related respond search share sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Heading(str):
    """A block of text that was a heading."""


@dataclass
class Element:
    """A container with its own blocks of text and its child elements, in page order."""

    label: str
    dropped: bool = False
    article: bool = False
    parts: list[str | Element] = field(default_factory=list)

    @property
    def children(self) -> list[Element]:
        return [part for part in self.parts if isinstance(part, Element)]


def parse(page: str | None) -> Element:
    """The tree of containers; tolerant of missing ends and of pages cut off anywhere."""
    page = page or ""
    root = Element("")
    stack = [(root, "", False)]  # open elements, their names, and whether an article is open
    open_names: Counter[str] = Counter()
    block: list[str] = []
    heading = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            stack[-1][0].parts.append(Heading(text) if heading else text)
        block.clear()

    at = 0
    while found := _MARKUP.search(page, at):
        block.append(page[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if name in SKIPPED and not found[1]:
            end = re.compile(rf"</{name}\s*>" + (r"|(?=<body\b)" if name == "head" else ""), re.IGNORECASE)
            closed = end.search(page, at)
            at = closed.end() if closed else len(page)
        elif name == "br":
            block.append(" ")
        elif name in CONTAINERS:
            end_block()
            heading = False
            if not found[1]:
                inside = stack[-1][2]
                element = _element(name, found[3], inside)
                stack[-1][0].parts.append(element)
                stack.append((element, name, inside or element.article))
                open_names[name] += 1
            elif open_names[name]:
                while True:
                    closed_name = stack.pop()[1]
                    open_names[closed_name] -= 1
                    if closed_name == name:
                        break
        elif name in BLOCKS:
            end_block()
            heading = not found[1] and name in HEADINGS
    block.append(page[at:])
    end_block()
    return root


def _element(name: str, attributes: str, inside_article: bool) -> Element:
    named = {a.lower(): b or c or d for a, b, c, d in _NAMED.findall(attributes)}
    words = set(re.findall(r"[a-z]+", " ".join(named.values()).lower()))
    telling = words & BOILERPLATE_NAMES if name not in ("html", "body", "main") else set()
    article = name in ("article", "main") or "main" in named.get("role", "")
    dropped = name in BOILERPLATE or bool(telling) or name == "header" and not inside_article
    return Element(f"{name} {named.get('class', '')}", dropped, article and not dropped)


def checksum(element: Element, block: str) -> int:
    """What blocks of text are compared by."""
    return zlib.crc32(f"{element.label}\n{block}".encode("utf-8", "replace"))


def outline(root: Element) -> tuple[str, set[tuple[int, int]]]:
    """A digest of a page's tree, equal for pages with the same elements, and its text as places and checksums."""
    digest, blocks = hashlib.md5(), set()
    waiting: list[Element | None] = [root]
    place = 0
    while waiting:
        element = waiting.pop()
        if element is None:
            digest.update(b"\0")
            continue
        digest.update(element.label.encode("utf-8", "replace") + b"\1")
        blocks.update((place, checksum(element, part)) for part in element.parts if isinstance(part, str))
        waiting += [None, *reversed(element.children)]
        place += 1
    return digest.hexdigest(), blocks


def tree_of(root: Element) -> str:
    """A page's tree as JSON, a pair of depth and label per element."""
    nodes, waiting = [], [(root, 0)]
    while waiting:
        element, depth = waiting.pop()
        nodes.append((depth, element.label))
        waiting += [(child, depth + 1) for child in reversed(element.children)]
    return json.dumps(nodes)


class Subtrees:
    """Different subtrees by number: equal ones share a number, which is above those of their children."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self.labels: list[str] = []
        self.children: list[tuple[int, ...]] = []
        self.sizes: list[int] = []
        self.most: dict[tuple[int, int], int] = {}

    def add(self, tree: str) -> int:
        """The number of a whole tree, given as JSON."""
        found: dict[int, list[int]] = {}  # by depth, subtrees whose parent is yet to come
        for depth, label in reversed(json.loads(tree)):
            children = tuple(reversed(found.pop(depth + 1, [])))
            number = self.numbers.setdefault((label, children), len(self.labels))
            if number == len(self.labels):
                self.labels.append(label)
                self.children.append(children)
                self.sizes.append(1 + sum(self.sizes[child] for child in children))
            found.setdefault(depth, []).append(number)
        return found[0][0]

    def paired(self, a: int, b: int) -> int:
        """The largest number of elements of two subtrees that can be paired, once `compare` has seen them."""
        return self.sizes[a] if a == b else self.most.get((a, b), 0)

    def compare(self, a: int, b: int) -> None:
        """Finds the largest numbers for two subtrees and for all below them that can be paired."""
        needed, waiting = set(), [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if a != b and self.labels[a] == self.labels[b] and (a, b) not in needed:
                needed.add((a, b))
                waiting += product(set(self.children[a]), set(self.children[b]))
        for a, b in sorted(needed):  # children first
            self.most[a, b] = 1 + int(self.most_paired(self.children[a], self.children[b])[-1])

    def most_paired(self, ours: tuple[int, ...], theirs: tuple[int, ...]) -> np.ndarray:
        """How many elements can be paired between a row of subtrees and each beginning of another."""
        best = np.zeros(len(theirs) + 1, np.int64)
        if ours and theirs:
            kinds, kind = np.unique(theirs, return_inverse=True)
            pairs = {one: np.array([self.paired(one, other) for other in kinds.tolist()]) for one in set(ours)}
            for one in ours:
                best[1:] = np.maximum(best[1:], best[:-1] + pairs[one][kind])
                best = np.maximum.accumulate(best)
        return best

    def pairs(self, ours: tuple[int, ...], theirs: tuple[int, ...]) -> Iterator[tuple[int, int]]:
        """Which subtrees of two rows to pair for the largest number, by halving the first row (Hirschberg)."""
        waiting = [(0, len(ours), 0, len(theirs))]
        while waiting:
            a, b, c, d = waiting.pop()
            while a < b and c < d and ours[a] == theirs[c]:  # nothing pairs better than equal subtrees
                yield a, c
                a, c = a + 1, c + 1
            if a == b or c == d:
                continue
            if b - a == 1:
                nearest = max(range(c, d), key=lambda other: self.paired(ours[a], theirs[other]))
                if self.paired(ours[a], theirs[nearest]):
                    yield a, nearest
                continue
            half = (a + b) // 2
            before = self.most_paired(ours[a:half], theirs[c:d])
            after = self.most_paired(ours[half:b][::-1], theirs[c:d][::-1])[::-1]
            cut = c + int((before + after).argmax())
            waiting += [(a, half, c, cut), (half, b, cut, d)]


def align(page: str, template: str) -> dict[int, int]:
    """Simple tree matching: places of the page's elements with those of the template that they are paired with."""
    trees = Subtrees()
    ours, theirs = trees.add(page), trees.add(template)
    trees.compare(ours, theirs)
    paired, waiting = {}, [(0, ours, 0, theirs)] if trees.paired(ours, theirs) else []
    while waiting:
        place, ours, other, theirs = waiting.pop()
        paired[place] = other
        below, below_other = trees.children[ours], trees.children[theirs]
        places = list(accumulate((trees.sizes[child] for child in below), initial=place + 1))
        others = list(accumulate((trees.sizes[child] for child in below_other), initial=other + 1))
        waiting += [(places[i], below[i], others[j], below_other[j]) for i, j in trees.pairs(below, below_other)]
    return paired


def nearest_templates(rare: pa.Table, templates: pa.Table) -> Iterator[tuple[int, int, dict[int, int]]]:
    """For each rare tree that a template shares at least half of its elements with, the nearest one and the pairs.

    Trees share no more elements than they have with the same depth and label,
    so templates are aligned in the order of that number, until none can be nearer.
    """
    elements = defaultdict(lambda: np.zeros(len(templates), np.int64))
    trees = templates["tree"].to_pylist()
    for number, tree in enumerate(trees):
        for element, n in Counter(map(tuple, json.loads(tree))).items():
            elements[element][number] = n
    for row, tree in enumerate(rare["tree"].to_pylist()):
        ours = Counter(map(tuple, json.loads(tree)))
        shared = sum(np.minimum(elements[element], n) for element, n in ours.items() if element in elements)
        nearest, best = -1, {}
        for number in np.argsort(-shared, kind="stable").tolist() if np.any(shared) else []:
            if shared[number] <= len(best) or 2 * shared[number] < ours.total():
                break
            paired = align(tree, trees[number])
            if len(paired) > len(best):
                nearest, best = number, paired
        if best and 2 * len(best) >= ours.total():
            yield row, nearest, best


def align_rare_trees(trees: DataFrame, templates: DataFrame) -> DataFrame:
    """Template text of trees that have no template: (host, layout, fixed), from the nearest template of the host.

    `trees` has the columns host, layout and tree, `templates` also n_pages and fixed.
    """
    block = pa.list_(pa.struct([("place", pa.int32()), ("checksum", pa.int64())]))
    names = ["host", "layout", "n_paired", "n_pages", "template", "fixed"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), block]

    def aligned(rare: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        for row, nearest, paired in nearest_templates(rare, known) if len(rare) and len(known) else []:
            fixed = defaultdict(list)
            for one in known["fixed"][nearest].as_py():
                fixed[one["place"]].append(one["checksum"])
            text = [{"place": place, "checksum": number} for place, other in paired.items() for number in fixed.get(other, [])]
            found = [rare["host"][row].as_py(), rare["layout"][row].as_py(), len(paired)]
            rows.append([*found, known["n_pages"][nearest].as_py(), known["layout"][nearest].as_py(), text])
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.table([pa.array(list(column), kind) for column, kind in zip(columns, types)], names)

    def n_groups(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("host").agg(F.ceil(F.count("*") / ALIGNED_TOGETHER).alias(name))

    def group(name: str) -> Column:
        return F.pmod(F.xxhash64("layout"), F.col(name))

    def every_group(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))

    known = templates.where("layout != ''").select("host", "layout", "tree", "n_pages", "fixed")
    rare = trees.join(known.select("host", "layout"), ["host", "layout"], "left_anti")
    groups = n_groups(rare, "n_rare").join(n_groups(known, "n_known"), "host")
    rare = rare.join(groups, "host").withColumn("ours", group("n_rare")).withColumn("theirs", every_group("n_known"))
    known = known.join(groups, "host").withColumn("theirs", group("n_known")).withColumn("ours", every_group("n_rare"))
    keys = ["host", "ours", "theirs"]
    schema = "host string, layout string, n_paired long, n_pages long, template string, fixed array<struct<place: int, checksum: bigint>>"
    rare, known = (rows.drop("n_rare", "n_known") for rows in (rare, known))
    known = known.toDF(*known.columns)  # columns of its own, as both sides come from one table
    found = rare.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(aligned, schema)
    return found.groupBy("host", "layout").agg(F.max_by("fixed", F.struct("n_paired", "n_pages", "template")).alias("fixed"))


def content(page: str | None, fixed: list[dict] | None, common: list[int] | None = None) -> str:
    """The text in a page's slots, one line per block.

    `fixed` are the places and checksums of the template's text. A page that no
    template is like has None and is compared with `common`, the checksums of all.
    """
    root = parse(page)
    template = {(block["place"], block["checksum"]) for block in fixed} if fixed is not None else None
    anywhere = set(common or ()) if template is None else set()
    found: list[tuple[bool, str]] = []
    place = -1
    waiting: list[tuple[Element | str, bool, bool, bool]] = [(root, False, False, False)]
    while waiting:
        part, dropped, in_article, is_content = waiting.pop()
        if isinstance(part, str):
            if is_content:
                found.append((in_article, part))
            continue
        place += 1
        in_article, dropped = in_article or part.article, dropped or part.dropped
        parts: list[tuple[Element | str, bool, bool, bool]] = []
        before_content = False  # whether the text that follows in this element is content
        for inner in reversed(part.parts):
            if isinstance(inner, str):
                number = checksum(part, inner)
                varies = number not in anywhere and (place, number) not in (template or ())
                before_content = varies or before_content and isinstance(inner, Heading)
                parts.append((inner, dropped, in_article, before_content and not dropped))
            else:
                parts.append((inner, dropped, in_article, False))
        waiting += parts
    everywhere = template is not None or not any(in_article for in_article, _ in found)
    return "\n".join(part for in_article, part in found if in_article or everywhere)


def induce_templates(pages: DataFrame) -> DataFrame:
    """Templates of hosts: (host, layout, fixed) from pages (host, html).

    One for each tree of elements that enough different pages of a host have,
    with the places and checksums of its text, one for each rare tree that is
    like one of these, and one with an empty layout for all pages of the host,
    where every place is 0.
    """

    @arrow_udf("struct<layout: string, tree: string, blocks: array<struct<place: int, checksum: bigint>>>")
    def outlined(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            root = parse(text.as_py())
            layout, blocks = outline(root)
            blocks.add((-1, 0))  # stands for the page itself
            blocks = [{"place": place, "checksum": block} for place, block in sorted(blocks)]
            rows.append({"layout": layout, "tree": tree_of(root), "blocks": blocks})
        block = pa.struct([("place", pa.int32()), ("checksum", pa.int64())])
        return pa.array(rows, pa.struct([("layout", pa.string()), ("tree", pa.string()), ("blocks", pa.list_(block))]))

    def anywhere(block: Column) -> Column:
        return F.struct(F.least(block["place"], F.lit(0)).alias("place"), block["checksum"].alias("checksum"))

    outlines = materialized(pages.where("host IS NOT NULL").select("host", outlined("html").alias("outline")))
    outlines = outlines.select("host", "outline.*")
    trees = outlines.groupBy("host", "layout").agg(F.max("tree").alias("tree"))  # a layout has one tree
    different = outlines.drop("tree").distinct()
    both = F.array(
        F.struct("layout", "blocks"),
        F.struct(F.lit("").alias("layout"), F.array_distinct(F.transform("blocks", anywhere)).alias("blocks")),
    )
    blocks = different.select("host", F.inline(both)).select("host", "layout", F.inline("blocks"))
    counts = blocks.groupBy("host", "layout", "place", "checksum").agg(F.count("*").alias("n"))
    counts = materialized(counts.where(F.col("n") >= LEAST_PAGES))
    layouts = counts.where("place < 0").select("host", "layout", F.col("n").alias("n_pages"))
    fixed = F.when(F.col("place") >= 0, F.struct("place", "checksum"))
    templates = materialized(
        counts.join(layouts, ["host", "layout"])
        .where(F.col("n") >= CONSTANT_SHARE * F.col("n_pages"))
        .groupBy("host", "layout")
        .agg(F.max("n_pages").alias("n_pages"), F.collect_list(fixed).alias("fixed"))
        .join(trees, ["host", "layout"], "left")
    )
    return templates.select("host", "layout", "fixed").unionByName(align_rare_trees(trees, templates))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds a column text to pages (url, html); empty where a page has none or is NULL.

    Pages without a readable host are taken by the names of their elements alone.
    """

    @arrow_udf("string")
    def layout(texts: pa.Array) -> pa.Array:
        return pa.array([outline(parse(text.as_py()))[0] for text in texts], pa.string())

    @arrow_udf("string")
    def extracted(texts: pa.Array, fixed: pa.Array, common: pa.Array) -> pa.Array:
        rows = zip(texts, fixed.to_pylist(), common.to_pylist())
        return pa.array([content(text.as_py(), *template) for text, *template in rows], pa.string())

    with_host = pages.withColumn("_host", F.try_parse_url("url", F.lit("HOST")))
    templates = materialized(induce_templates(with_host.select(F.col("_host").alias("host"), "html")))
    own = templates.where("layout != ''").select(
        F.col("host").alias("_host"), F.col("layout").alias("_layout"), F.col("fixed").alias("_own")
    )
    common = templates.groupBy(F.col("host").alias("_host")).agg(
        F.array_distinct(F.flatten(F.collect_list("fixed.checksum"))).alias("_common")
    )
    if templates.count() <= MAX_SENT_TEMPLATES:
        own, common = F.broadcast(own), F.broadcast(common)
    text: Column = extracted("html", "_own", F.when(F.col("_own").isNull(), F.col("_common")))
    return (
        with_host.withColumn("_layout", layout("html"))
        .join(own, ["_host", "_layout"], "left")
        .join(common, "_host", "left")
        .withColumn("text", text)
        .drop("_host", "_layout", "_own", "_common")
    )
