"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  One page of the host serves as its reference.  Every page is parsed to a DOM
tree and aligned with the reference by simple tree matching: the largest set of node pairs with equal tags and classes that keeps
parents and the order of siblings.  Matched nodes share a slot; a node without a partner is a slot of its own, named by its
path from the nearest matched one.  Texts are then counted by slot over all distinct pages of the host.  A text that most pages
with such a slot have there is template; a slot whose text varies may be content.  Menus, adverts and footers vary as
well, so content also has to lie outside elements whose tag or class names such a part.

An article element is a hint.  It is the text if it holds more than what else may be content; otherwise both are.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloss.llm.batches import slices
from cohortloss.sources.tables import stored_table

#: Distinct pages that must agree on a template text, and their least share of the host's pages that have its place.
AGREE, SHARE = 3, 2 / 3
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "object", "canvas", "head", "select", "textarea", "button"}
CHROME = HIDDEN | {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
#: A block that starts inside one of these ends it, as browsers do.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold the page's text.
BODY = {"body", "main", "article"}
_WORD = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|overlay|menu|nav[a-z]*|breadcrumbs?|header|masthead|"
         r"footer|sidebar|side|widget|aside|related|recommend\w*|comments?|discussion|replies|disqus|respond|share|sharing|social|subscribe|"
         r"newsletter|signup|login|search|pagination|pager|tags?|complementary|contentinfo|alert)")
#: Whole class names, ids or roles that name a part of the page other than the article: one of the words, with words for its
#: position or shape at most.  `site-header` is such a part; `has-sidebar` and `post-header` are not.
PARTS = re.compile(rf"(?:(?:site|main|top|bottom|left|right|primary|secondary|global|mobile)[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|bar|block|box|area|wrap|wrapper|"
                   r"container|inner|list|links?|items?|slot|unit|buttons?|icons?|form|posts?|articles?|top|bottom|left|right|\d+))*", re.I)
#: Parts written by or for others than the article's author; an article element in one isn't the page's.
OTHERS = re.compile(rf"(?:[a-z]+[_-]+)*(?:ads?|advert\w*|sponsor\w*|promo\w*|related|recommend\w*|comments?|discussion|replies|reply|disqus|respond|cards?|teasers?)(?:[_-]+\w+)*", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Node:
    tag: str
    label: str = ""  # tag with its class, which tells siblings apart
    part: str = ""  # "hidden", "other" or "layout" if it isn't the article by its name
    children: list = field(default_factory=list)  # nodes and texts in page order


def part_of(tag: str, names: dict[str, str]) -> str:
    """Why an element isn't the page's text: never shown, another part of the page, or a part of the layout, which may hold the article."""
    if tag in HIDDEN:
        return "hidden"
    words = " ".join(names.get(k, "") for k in ("class", "id", "role")).split()
    if tag == "article":
        return "other" if any(map(OTHERS.fullmatch, words)) else ""
    if tag in BODY:
        return ""
    if tag in CHROME or "hidden" in names or names.get("aria-hidden") == "true":
        return "other"
    found = [w for w in words if PARTS.fullmatch(w)]
    return "other" if any(map(OTHERS.fullmatch, found)) else "layout" if found else ""


def parse(page: str) -> Node:
    """A forgiving DOM: unclosed elements end with their parent, stray end tags are passed over."""
    root = Node("html", "html")
    stack, at = [root], 0
    while at < len(page):
        m = _TAG.search(page, at)
        if not m:
            break
        if m.start() > at:
            stack[-1].children.append(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in INLINE:  # an unclosed inline element doesn't outlive its block
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in CLOSES.get(tag, ()) or tag not in CLOSES and stack[depth].tag == "p":
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE:
                    break
        names = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(m[3])} if m[3] else {}
        node = Node(tag, f"{tag}.{names.get('class', '')}", part_of(tag, names))
        if tag == "body":  # it ends a head that was never closed
            del stack[next((k for k, above in enumerate(stack) if above.tag == "head"), len(stack)):]
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not m[3].endswith("/"):
            stack.append(node)
    if at < len(page):
        stack[-1].children.append(page[at:])
    return root


def _runs(node: Node) -> list[list[Node]]:
    """Block elements below a node, neighbours with the same label together; a list of any length counts as one."""
    out: list[list[Node]] = []
    todo = node.children[::-1]
    while todo:
        child = todo.pop()
        if isinstance(child, str) or child.part in ("hidden", "other"):
            continue
        if child.tag in INLINE:
            todo += child.children[::-1]
        elif out and out[-1][0].label == child.label:
            out[-1].append(child)
        else:
            out.append([child])
    return out


def skeleton(root: Node) -> list:
    """A page's tree of labels as [label, children], one child per run."""
    out: list = [root.label, []]
    todo = [(root, out)]
    while todo:
        node, mine = todo.pop()
        for run in _runs(node):
            mine[1].append([run[0].label, []])
            todo.append((run[0], mine[1][-1]))
    return out


def written(tree: list) -> str:
    """A tree as a flat JSON list of depths and labels in page order; nested JSON can't be as deep as a page."""
    out, todo = [], [(0, tree)]
    while todo:
        depth, (label, children) = todo.pop()
        out.append((depth, label))
        todo += [(depth + 1, child) for child in reversed(children)]
    return json.dumps(out)


def read_tree(text: str) -> list:
    """The tree that ``written`` wrote."""
    above: list = [[None, []]]
    for depth, label in json.loads(text):
        del above[depth + 1:]
        above.append([label, []])
        above[-2][1].append(above[-1])
    return above[0][1][0]


def _aligned(size: tuple[int, int], weights: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest pairs of children that keep their order on both sides."""
    n, m = size
    if len(weights) <= 1:
        return sum(weights.values()), list(weights)
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        row, below = best[i], best[i + 1]
        for j in range(m - 1, -1, -1):
            w = weights.get((i, j), 0)
            row[j] = max(below[j], row[j + 1], w + below[j + 1] if w else 0)
    i = j = 0
    chosen = []
    while i < n and j < m:
        if (i, j) in weights and best[i][j] == weights[i, j] + best[i + 1][j + 1]:
            chosen.append((i, j))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return best[0][0], chosen


def slots(root: Node, reference: list) -> dict[Node, str]:
    """The slot of every node that simple tree matching pairs with a node of the reference."""
    out, todo = {}, [(root, reference, "0")]
    while todo:
        top, model, name = todo.pop()
        # All pairs that could match, parents first; each has one pair of parents.
        pairs, children = [(top, model)], []
        for node, at in pairs:
            runs, below = _runs(node), {}
            for i, run in enumerate(runs):
                for j, other in enumerate(at[1]):
                    if run[0].label == other[0]:
                        below[i, j] = len(pairs)
                        pairs.append((run[0], other))
            children.append((runs, below))
        size, chosen = [0] * len(pairs), [[]] * len(pairs)
        for k in range(len(pairs) - 1, -1, -1):
            runs, below = children[k]
            total, chosen[k] = _aligned((len(runs), len(pairs[k][1][1])), {at: size[child] for at, child in below.items()})
            size[k] = total + 1
        open_ = [(0, name)]
        while open_:
            k, name = open_.pop()
            out[pairs[k][0]] = name
            runs, below = children[k]
            for i, j in chosen[k]:
                open_.append((below[i, j], f"{name}.{j}"))
                todo += [(more, pairs[k][1][1][j], f"{name}.{j}") for more in runs[i][1:]]
    return out


#: What a block may be: text outside any article, text of the page's article, or an article of another part.
PLAIN, ARTICLE, ASIDE = range(3)


def blocks(root: Node, slot: dict[Node, str]) -> list[tuple[str, str, int]]:
    """The page's text blocks in order: slot, text with single spaces, and kind.  Other parts are left out."""
    out, held = [], []

    def close(place: str, kind: int | None) -> None:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text and kind is not None:
            out.append((place, text, kind))

    # An explicit stack, since pages may nest deeper than Python calls; None marks the end of a block.
    todo: list = [(root, "", "", False)]
    while todo:
        node, place, part, marked = todo.pop()
        kind = (None if part and not marked else ASIDE if part == "other" else ARTICLE if marked else PLAIN)
        if isinstance(node, str):
            held.append(node)
        elif node is None:
            close(place, kind)
        elif node.part != "hidden":
            inline = node.tag in INLINE
            if not inline or node.part:
                close(place, kind)
            inner = slot.get(node) or (place if inline else f"{place}/{node.label}")
            worst = "other" if "other" in (part, node.part) else part or node.part
            within = (marked or node.tag in ("article", "main"), worst)
            if node.tag == "br":
                held.append(" ")
            if not inline or node.part:
                todo.append((None, inner, worst, within[0]))
            todo += [(child, inner, worst, within[0]) for child in reversed(node.children)]
    close("", PLAIN)
    return out


def spot(place: str, text: str = "") -> int:
    """A 64-bit number for a text in its slot, or for the slot itself."""
    return int.from_bytes(blake2b(f"{place}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def page_blocks(page: str, reference: str | None = None) -> list[tuple[str, str, int]]:
    """Text blocks of a page with slots by the host's reference, as ``written`` gives it."""
    root = parse(page)
    return blocks(root, slots(root, read_tree(reference)) if reference else {})


def main_text(page: str, template: frozenset[int] = frozenset(), reference: str | None = None) -> str:
    """The page's content blocks joined by single spaces.

    Outside articles, blocks go that the template has in the same slot.  The page's article is the text, whole, if it is longer than all
    that remains beside it.  Without either, articles of other parts are taken, since nothing else can be the text.
    """
    found = [(text, kind) for place, text, kind in page_blocks(page, reference) if kind != PLAIN or spot(place, text) not in template]
    size = [sum(len(text) for text, kind in found if kind == k) for k in (PLAIN, ARTICLE)]
    wanted = (ASIDE,) if not any(size) else (ARTICLE,) if size[ARTICLE] >= size[PLAIN] else (PLAIN, ARTICLE)
    return " ".join(text for text, kind in found if kind in wanted)


def host_of(url: F.Column) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def references(pages: DataFrame) -> DataFrame:
    """host and the tree of labels of one of its pages, as ``written`` gives it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                trees = [written(skeleton(parse(page))) for page in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(trees, pa.string())], ["host", "reference"])

    # The page is the same whatever the order of rows.
    one = pages.groupBy("host").agg(F.min(F.struct("page", "html")).alias("first")).select("host", "first.html")
    return one.mapInArrow(read, "host string, reference string")


def wrappers(pages: DataFrame) -> DataFrame:
    """host, its reference, and its template texts, as ``spot`` numbers them.

    All distinct pages count, each once.  Texts inside articles are never template.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                rows, places, spots = [], [], []
                for row, (page, reference) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                    outside = {(place, text) for place, text, kind in page_blocks(page, reference) if kind == PLAIN}
                    found = [(spot(place), spot(place, text)) for place, text in outside]
                    found += [(place, place) for place in {place for place, _ in found}]
                    rows += [row] * len(found)
                    places += [place for place, _ in found]
                    spots += [at for _, at in found]
                rows = pa.array(rows, pa.int64())
                yield pa.record_batch([part.column(0).take(rows), part.column(1).take(rows), pa.array(places, pa.int64()), pa.array(spots, pa.int64())],
                                      ["host", "page", "place", "spot"])

    texts = pages.where("trim(html) <> ''").select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), F.col("html").cast("string"))
    trees = stored_table(pages.sparkSession, references(texts), "page-trees")
    found = texts.join(trees, "host").select("host", "page", "html", "reference").mapInArrow(read, "host string, page bigint, place bigint, spot bigint").distinct()
    counts = stored_table(pages.sparkSession, found.groupBy("host", "place", "spot").agg(F.count("*").alias("n")).where(F.col("n") >= AGREE), "page-spots")
    places = counts.where("spot = place").select("host", "place", F.col("n").alias("pages"))
    common = counts.where("spot <> place").join(places, ["host", "place"]).where(F.col("n") >= SHARE * F.col("pages"))
    return trees.join(common.groupBy("host").agg(F.collect_list("spot").alias("template")), "host", "left")


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars, the length of text in code points, for every page.

    A null or empty page has an empty text.  A page without a host shares a wrapper with the others that have none.
    Repeated rows are each read; other columns are ignored; an empty table gives an empty result.
    """
    learned = stored_table(pages.sparkSession, wrappers(pages), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                texts = [main_text(page or "", frozenset(template or ()), reference)
                         for page, template, reference in zip(*(part.column(k).to_pylist() for k in (2, 3, 4)), strict=True)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                      ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), host_of(F.col("url")).alias("host"))
    return rows.join(learned, "host", "left").select("page_id", "url", "html", "template", "reference").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
