"""Main text of web pages, with a wrapper learned per host.

Pages of one host share a template. The DOM tree of each page is aligned with that of one page of
its host by simple tree matching, which gives each text a slot. A text that stands in its slot on
nearly all different pages of the host belongs to the template. The text that varies shows which
part of the layout holds the content. Elements that say what they are, such as articles, menus and
adverts, are taken at their word where the amount of text bears them out.
"""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.url_rules import host_of
from txnrisk.session import materialize, stored

CONSTANT_SHARE = 0.9
REGION_SHARE = 0.8
# Less than this part of the text of a page tells nothing about where its main text is.
SLIGHT_SHARE = 0.25
BROADCAST_BYTES = 16 << 20
SALTS = 64
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+[^>]*)(?:>|\Z)", re.S)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements whose content is read up to their end tag, without markup.
RAW = frozenset("script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end where the next of their kind begins.
REPEATED = frozenset("li dt dd tr td th option".split())
# Elements, and names in their class, id or role, that hold no main text.
ASIDE_TAGS = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer hidden menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# A compound of aside words and these is an aside too, as in related-posts; no-sidebar is none.
ASIDE_PARTS = frozenset("area articles block box buttons container group items link links list module panel posts section site top bottom wrap wrapper".split())
# Their names tell of the layout around them, as in <body class="sidebar">.
NEVER_ASIDE = frozenset("html body main article".split())
MAIN_TAGS = frozenset("div section table td".split())
# Elements that part a page into regions.
CONTAINERS = frozenset("article body center div form main section table td".split())


@dataclass
class Node:
    """An element with its texts; `number` counts nodes in page order.

    An aside either `hides` its content itself or stands in an element that does.
    """

    tag: str
    number: int
    aside: bool
    article: bool
    hides: bool = False
    children: list[Node] = field(default_factory=list)


def parse(page: str | None) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of block elements of a page and its texts in page order, markup errors and all.

    A text ends where a block begins or ends. A new block ends an open paragraph. End tags without
    a start are passed over, and what is still open at the end of the page ends there. An inline
    element that is an aside is a node too, but the text around it goes on after its end.
    """
    root = Node("", 0, False, False)
    # Of each open node: the text since its last block, and the plain inline elements open in it.
    path, held, plain = [root], [[]], [[]]
    blocks, n, at = [], 1, 0
    source = page or ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(held[-1])).split())
        held[-1].clear()
        if text:
            blocks.append((path[-1], text))

    def close(depth: int) -> None:
        while len(path) > depth:
            flush()
            for opened in (path, held, plain):
                opened.pop()

    def enter(tag: str, aside: bool, article: bool) -> None:
        path.append(Node(tag, n, path[-1].aside or aside, article, aside))
        path[-2].children.append(path[-1])
        held.append([])
        plain.append([])

    while found := TOKEN.search(source, at):
        held[-1].append(source[at : found.start()])
        at, end, tag = found.end(), found[1], (found[2] or "").lower()
        if tag == "br":
            held[-1].append(" ")
        if not tag or tag in VOID:
            continue
        if tag in INLINE:
            if not end and _is_aside(_names(found[3])):
                enter(tag, True, path[-1].article)
                n += 1
            elif not path[-1].aside:
                continue
            elif not end:
                plain[-1].append(tag)
            elif tag in plain[-1]:
                plain[-1].remove(tag)
            else:
                depth = len(path) - 1
                while path[depth].tag != tag and path[depth].tag in INLINE | {"p"}:
                    depth -= 1
                if path[depth].tag == tag:
                    close(depth)
            continue
        if end:
            close(next((i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag), len(path)))
            flush()
            continue
        while True:
            depth = next(i for i in range(len(path) - 1, -1, -1) if path[i].tag not in INLINE)
            if path[depth].tag != "p" and (path[depth].tag != tag or tag not in REPEATED):
                break
            close(depth)
        flush()
        article = path[-1].article or tag in ("article", "main")
        names = _names(found[3])
        aside = tag in ASIDE_TAGS or tag == "header" and not article or tag not in NEVER_ASIDE and _is_aside(names)
        enter(tag, aside, article or tag in MAIN_TAGS and "main" in names)
        # A form around a whole article doesn't hide it.
        if tag in ("article", "main") and all(node.tag == "form" and not node.article for node in path if node.hides):
            path[-1].aside = False
        n += 1
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b", re.I).search(source, at)
            at = stop.start() if stop else len(source)
    held[-1].append(source[at:])
    close(0)
    return root, blocks


def _names(attributes: str) -> list[str]:
    """Whole names in the class, id and role of an element."""
    return [name for v in LABELS.findall(attributes or "") for name in "".join(v).lower().split()]


def _is_aside(names: list[str]) -> bool:
    parts = ({p for p in re.split(r"[^a-z0-9]+", name) if p} for name in names)
    return any(p & ASIDE_WORDS and p <= ASIDE_WORDS | ASIDE_PARTS for p in parts)


def shape(root: Node) -> list:
    """[tag, numbers, children] with neighbours of the same tag folded into one, as lists repeat."""
    nodes = list(_nodes(root))
    parts = {id(n): [n.tag, [n.number], []] for n in nodes}
    for node in reversed(nodes):
        folded = parts[id(node)][2]
        for child in node.children:
            if folded and folded[-1][0] == child.tag:
                _merge(folded[-1], parts[id(child)])
            else:
                folded.append(parts[id(child)])
    return parts[id(root)]


def _nodes(root: Node) -> Iterator[Node]:
    """A node and all below it, each before its children."""
    waiting = [root]
    while waiting:
        yield (node := waiting.pop())
        waiting += reversed(node.children)


def _merge(a: list, b: list) -> None:
    """Fold `b` into its neighbour `a`: children of the same tag and order become one."""
    waiting = [(a, b)]
    while waiting:
        x, y = waiting.pop()
        x[1] += y[1]
        if len(x[2]) == len(y[2]) and all(c[0] == d[0] for c, d in zip(x[2], y[2])):
            waiting += zip(x[2], y[2])
        else:
            x[2] += y[2]


def packed(part: list) -> str:
    """A shape as text: depth, tag and first number of each of its nodes, without nesting."""
    rows, waiting = [], [(0, part)]
    while waiting:
        depth, (tag, numbers, children) = waiting.pop()
        rows.append((depth, tag, numbers[0]))
        waiting += ((depth + 1, c) for c in reversed(children))
    return json.dumps(rows)


def unpacked(text: str) -> list:
    path: list[list] = []
    for depth, tag, number in json.loads(text):
        del path[depth:]
        part = [tag, [number], []]
        if path:
            path[-1][2].append(part)
        path.append(part)
    return path[0]


def match(a: list, b: list) -> list[tuple[int, int]]:
    """Simple tree matching: the pairs of the most nodes that two shapes share in order."""
    if a[0] != b[0]:
        return []
    kind, kinds = _kinds(a, b)
    nodes: list[int] = []
    for _, *below in kinds:
        nodes.append(1 + sum(nodes[c] for c in below))
    # Parts can only be paired below a pair, and pairs of the same two kinds share as many nodes.
    pairs = [(kind[id(a)], kind[id(b)])]
    sizes = dict.fromkeys(pairs, 0)
    for x, y in pairs:
        alike = _alike(kinds[x], kinds[y])
        below = product(set(kinds[x][alike:]), set(kinds[y][alike:]))
        new = [(c, d) for c, d in below if kinds[c][0] == kinds[d][0] and (c, d) not in sizes]
        sizes |= dict.fromkeys(new, 0)
        pairs += new
    for x, y in sorted(pairs):
        alike, row = _alike(kinds[x], kinds[y]), [0]
        for row in _rows(kinds[x][alike:], kinds[y][alike:], sizes):
            pass
        sizes[x, y] = 1 + sum(nodes[c] for c in kinds[x][1:alike]) + int(row[-1])
    found, waiting = [], [(a, b)]
    while waiting:
        x, y = waiting.pop()
        found += ((n, y[1][0]) for n in x[1])
        first, second = ([kind[id(c)] for c in part[2]] for part in (x, y))
        waiting += ((x[2][i], y[2][j]) for i, j in _aligned(first, second, sizes))
    return found


def _kinds(*roots: list) -> tuple[dict[int, int], list[tuple]]:
    """The kind of each part by its id, and each kind's tag and kinds of children. Equal trees are of one kind."""
    kind: dict[int, int] = {}
    kinds: dict[tuple, int] = {}
    for root in roots:
        parts = [root]
        for part in parts:
            parts += part[2]
        for part in reversed(parts):
            kind[id(part)] = kinds.setdefault((part[0], *(kind[id(c)] for c in part[2])), len(kinds))
    return kind, list(kinds)


def _alike(x: Sequence, y: Sequence) -> int:
    """How many entries two lists have in common at their start. Equal children there are always best paired."""
    return next((i for i, (c, d) in enumerate(zip(x, y)) if c != d), min(len(x), len(y)))


def _rows(xs: Sequence[int], ys: Sequence[int], sizes: dict[tuple[int, int], int], above: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each start of `xs`, the most nodes that it shares with each start of `ys`; goes on from row `above`."""
    gains = {x: np.array([sizes.get((x, y), 0) for y in ys], np.int64) for x in set(xs)}
    row = np.zeros(len(ys) + 1, np.int64) if above is None else above
    for x in xs:
        above, row = row, np.zeros_like(row)
        np.maximum.accumulate(np.maximum(above[1:], above[:-1] + gains[x]), out=row[1:])
        yield row


def _aligned(xs: list[int], ys: list[int], sizes: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """Places of the children that are paired. Only some rows are kept, and those between are made again."""
    alike = _alike(xs, ys)
    found, xs, ys = [(i, i) for i in range(alike)], xs[alike:], ys[alike:]
    i, j, step = len(xs), len(ys), math.isqrt(len(xs)) + 1
    if not i or not j:
        return found
    kept = [np.zeros(j + 1, np.int64), *islice(_rows(xs, ys, sizes), step - 1, None, step)]
    while i and j:
        top = (i - 1) // step
        rows, top = [kept[top], *_rows(xs[top * step : i], ys, sizes, kept[top])], top * step
        while i > top and j:
            row, above = rows[i - top], rows[i - top - 1]
            if row[j] == above[j]:
                i -= 1
            elif row[j] == row[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((alike + i, alike + j))
    return found


def slots(root: Node, frame: str | None) -> dict[int, int]:
    """The node of the host's frame page that each node of a page is aligned with."""
    return dict(match(shape(root), unpacked(frame))) if frame else {}


def _key(slot: int, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{slot} {text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def article_texts(blocks: list[tuple[Node, str]]) -> list[str] | None:
    """The texts in article and main elements, unless they hold only a slight part of all text outside asides.

    None tells that the elements don't show where the main text is: a story may stand beside an empty
    main element, or beside an article element that only announces another page.
    """
    shown = [(n, t) for n, t in blocks if not n.aside]
    found = [t for n, t in shown if n.article]
    return found if found and sum(map(len, found)) >= SLIGHT_SHARE * sum(len(t) for _, t in shown) else None


def without_template(root: Node, blocks: list[tuple[Node, str]], frame: str | None, template: frozenset[int]) -> list[tuple[Node, str]]:
    """The texts outside asides that don't belong to the host's template.

    Where only a slight part of a page varies, the pages of its host are near copies of each other.
    They then tell nothing about a template, and all texts stay.
    """
    shown = [(n, t) for n, t in blocks if not n.aside]
    place = slots(root, frame) if template else {}
    kept = [(n, t) for n, t in shown if not template or _key(place.get(n.number, -1), t) not in template]
    return kept if sum(len(t) for _, t in kept) >= SLIGHT_SHARE * sum(len(t) for _, t in shown) else shown


def outline(root: Node) -> tuple[str, dict[int, int]]:
    """The depths of a page's containers in page order, and the container that each node stands in."""
    depths, places, waiting = [], {}, [(root, 0, -1)]
    while waiting:
        node, depth, place = waiting.pop()
        if place < 0 or node.tag in CONTAINERS and not node.aside:
            place = len(depths)
            depths.append(depth)
            depth += 1
        places[node.number] = place
        waiting += ((child, depth, place) for child in reversed(node.children))
    return " ".join(map(str, depths)), places


def region(depths: str, sizes: dict[int, int]) -> tuple[int, int]:
    """First and last container of the part of a layout that holds the main text.

    `sizes` has the length of the text that stands in each container, over all pages of the layout.
    From the whole page, the search goes down as long as one part holds REGION_SHARE of the text.
    """
    levels = [int(d) for d in depths.split()]
    below, ends, children, path = [sizes.get(i, 0) for i in range(len(levels))], list(range(len(levels))), [[] for _ in levels], []
    for i, depth in enumerate(levels):
        del path[depth:]
        if path:
            children[path[-1]].append(i)
        path.append(i)
    for i in reversed(range(len(levels))):
        below[i] += sum(below[c] for c in children[i])
        ends[i] = ends[children[i][-1]] if children[i] else i
    at = 0
    while children[at]:
        largest = max(children[at], key=below.__getitem__)
        if below[largest] < REGION_SHARE * below[at]:
            break
        at = largest
    return at, ends[at]


def _with_groups(pages: DataFrame, groups: DataFrame, key: str, how: str) -> DataFrame:
    """`pages` joined to `groups`, a stored table with one row per host or layout.

    A table of up to BROADCAST_BYTES goes to every executor, and pages stay where they are. A
    larger one is copied SALTS times, so that the pages of one group are dealt over as many tasks.
    """
    size = groups.agg(F.sum(F.length(F.struct("*").cast("string")))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(groups), key, how)
    salted = pages.withColumn("salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "salt"], how).drop("salt")


def _templates(pages: DataFrame) -> DataFrame:
    """(host, frame, template): per host the shape of one page and the keys of constant texts."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in batch["html"].to_pylist():
                root, blocks = parse(page)
                rows.append((packed(shape(root)), _key(0, "\n".join(t for _, t in blocks))))
            columns = zip(*rows) if rows else [(), ()]
            kinds = (pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["host"], *(pa.array(c, t) for c, t in zip(columns, kinds))], ["host", "shape", "page"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, frame in zip(*(batch[c].to_pylist() for c in ("host", "html", "frame"))):
                root, blocks = parse(page)
                place, whole = slots(root, frame), _key(0, "\n".join(t for _, t in blocks))
                rows += {(host, whole, _key(place.get(n.number, -1), t)) for n, t in blocks if not n.aside}
            columns = zip(*rows) if rows else [(), (), ()]
            kinds = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["host", "page", "text"])

    seen = pages.select("host", "html").mapInArrow(digests, "host string, shape string, page long")
    hosts = (
        seen.groupBy("host", "page").agg(F.min("shape").alias("shape"))
        .groupBy("host").agg(F.min_by("shape", "page").alias("frame"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    hosts = materialize(hosts)
    framed = _with_groups(pages.select("host", "html"), hosts.select("host", "frame"), "host", "inner")
    found = framed.mapInArrow(texts, "host string, page long, text long")
    constant = found.distinct().groupBy("host", "text").count().join(hosts, "host").where(F.col("count") >= CONSTANT_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.first("frame").alias("frame"), F.collect_list("text").alias("template"))


def _read(page: str | None, frame: str | None, template: frozenset[int]) -> tuple[str | None, str | None, list[tuple[int, str]] | None]:
    """The text of a page where its elements tell it, else its layout and texts with their containers."""
    root, blocks = parse(page)
    found = article_texts(blocks)
    kept = without_template(root, blocks, frame, template) if found is None else []
    if not kept:
        return "\n\n".join(found or []), None, None
    layout, places = outline(root)
    return None, layout, [(places[n.number], t) for n, t in kept]


def main_text(page: str | None) -> str:
    """The main text of a page by itself, without other pages of its host or layout."""
    text, layout, parts = _read(page, None, frozenset())
    if layout is None:
        return text
    sizes = Counter()
    for place, part in parts:
        sizes[place] += len(part)
    first, last = region(layout, sizes)
    return "\n\n".join(part for place, part in parts if first <= place <= last)


def _regions(parts: DataFrame) -> DataFrame:
    """(layout, first, last): the containers that hold the main text of the pages of each layout."""

    @F.pandas_udf("first int, last int")
    def found(layout: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = [region(depths, {s["place"]: s["size"] for s in size}) for depths, size in zip(layout, sizes)]
        return pd.DataFrame(rows, columns=["first", "last"])

    sizes = parts.select("layout", F.inline("parts")).groupBy("layout", "place").agg(F.sum(F.length("part")).alias("size"))
    layouts = sizes.groupBy("layout").agg(F.collect_list(F.struct("place", "size")).alias("sizes"))
    return layouts.select("layout", found("layout", "sizes").alias("region")).select("layout", "region.*")


def extract(pages: DataFrame) -> DataFrame:
    """`pages` (url, html, ...) with a column `text`, the main text, in place of html.

    The main text is what stands in article elements, unless these hold only a slight part of a page.
    On other pages, texts of the host's template are taken out, and the part of the layout that holds
    most of what is left, over all pages of all hosts with that layout, is the main text. A host with
    a single page has no template. Null and empty pages have an empty text. Copies of a page count
    once in its host's template. An empty table gives an empty result.
    """
    others = F.struct(*(f"`{c}`" for c in pages.columns if c not in ("html", "text")))
    rows = pages.select(others.alias("rest"), host_of(F.col("url")).alias("host"), "html")
    templates = materialize(_templates(rows))

    @F.udf("text string, layout string, parts array<struct<place int, part string>>", useArrow=True)
    def read(page: str | None, frame: str | None, template: list[int] | None) -> tuple:
        return _read(page, frame, frozenset(() if template is None else template))

    framed = _with_groups(rows, templates, "host", "left")
    done = stored(framed.select("rest", read("html", "frame", "template").alias("page")).select("rest", "page.*"), "page_texts")
    unclear = done.where(F.col("layout").isNotNull())
    placed = _with_groups(unclear.drop("text"), materialize(_regions(unclear)), "layout", "left")
    inside = F.filter("parts", lambda p: p["place"].between(F.col("first"), F.col("last")))
    chosen = placed.select("rest", F.array_join(F.transform(inside, lambda p: p["part"]), "\n\n").alias("text"))
    return done.where(F.col("layout").isNull()).select("rest", "text").unionByName(chosen).select("rest.*", "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the `pages` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
