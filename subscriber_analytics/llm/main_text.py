"""Main text of web pages by scoring the tree of blocks.

Every paragraph earns points for its length and its commas. Its container gets
all of them, the container above half, and those further up ever less. Points
are discounted by the share of a container's text that lies in links. The best
container is the article, or the whole article or main element around it;
sibling blocks that read like it are kept with it.

Parts that are never article text (scripts, menus, forms, side columns, notices,
comments) are left out of the tree by their tags, roles and class names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from subscriber_analytics.llm.words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|select|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>[^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end when a like one begins.
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LEFT_OUT = frozenset("aside dialog fieldset footer form menu nav".split())
WHOLE_PAGE = frozenset("article body html main".split())
_LEFT_OUT_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"form|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: A name that begins like this tells of a page's layout or style, as in ``no-sidebar`` or ``long-form``.
_ABOUT_LAYOUT = re.compile(r"(?:no|has|hide|long|show|with|without)[_-]", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

ARTICLE_BONUS = 25
#: Share of the best score from which a sibling container belongs to the article.
SIBLING_SHARE = 0.2
#: Most of a kept sibling's text that may lie in links.
SIBLING_LINKS = 0.25


@dataclass
class Node:
    tag: str
    parent: Node | None
    left_out: bool
    in_article: bool
    points: float = 0.0
    size: int = 0
    linked: int = 0
    blocks: list[int] = field(default_factory=list)


def page_blocks(page: str) -> tuple[list[Node], list[tuple[Node, str, int]]]:
    """Block elements of a page, and its text blocks: element, text, characters in links."""
    root = Node("html", None, False, False)
    nodes, blocks, here = [root], [], root
    parts: list[str] = []
    link, linked, last = False, 0, 0

    def close() -> None:
        nonlocal linked
        if parts and not here.left_out:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((here, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > last:
            parts.append(piece := page[last : token.start()])
            linked += len(piece) if link else 0
        last = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            link = False
            if token["end"]:
                at = here
                while at.parent and at.tag != tag:
                    at = at.parent
                here = at.parent or here if at.tag == tag else here
            elif tag != "hr" and not (tag in ("html", "body") and here is root and tag == "html"):
                if here.tag == "p" or here.tag in HEADINGS or here.tag in ENDS_LIKE.get(tag, ()):
                    here = here.parent or here
                if here.tag in ENDS_LIKE.get(tag, ()):
                    here = here.parent or here
                here = Node(tag, here, here.left_out or _is_left_out(tag, token["more"], here.in_article), here.in_article or tag in ("article", "main"))
                nodes.append(here)
    parts.append(page[last:])
    close()
    return nodes, blocks


def _is_left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if not attributes or attributes.isspace():
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    if tag in WHOLE_PAGE and "comment" not in names.lower():
        return False
    return bool(_HIDDEN.search(attributes)) or any(_LEFT_OUT_NAME.search(n) for n in names.split() if not _ABOUT_LAYOUT.match(n))


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    nodes, blocks = page_blocks(page or "")
    if not blocks:
        return ""
    for k, (node, text, linked) in enumerate(blocks):
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        container = node.parent if node.parent and (node.tag in ("p", "pre", "blockquote", "li") or node.tag in HEADINGS) else node
        node.blocks.append(k)
        at: Node | None = node
        level = 0
        while at:
            at.size += len(text)
            at.linked += linked
            if level or at is container:
                at.points += points / (3 * level if level > 1 else level + 1)
                level += 1
            at = at.parent

    def score(node: Node) -> float:
        bonus = ARTICLE_BONUS if node.tag in ("article", "main") and node.points else 0
        return (node.points + bonus) * (1 - node.linked / max(1, node.size))

    best = max((n for n in nodes if not n.left_out), key=score)
    least = SIBLING_SHARE * score(best)
    best = _whole_article(best)
    kept = {id(best)}
    for node in nodes:
        if node.parent and id(node.parent) in kept:
            kept.add(id(node))
        elif node.parent is best.parent and node is not best and node.linked <= SIBLING_LINKS * node.size:
            plain = node.tag == "p" or node.tag in HEADINGS
            if plain or score(node) >= least:
                kept.add(id(node))
    return "\n".join(text for node, text, _ in blocks if id(node) in kept)


def _whole_article(node: Node) -> Node:
    """The outermost article element around a node, else the main element, else the node."""
    around, at = {}, node
    while at:
        around[at.tag] = at
        at = at.parent
    return around.get("article") or around.get("main") or node


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the page source by the column ``text``, the page's main text.

    White space inside a block becomes one space; blocks stand one per line. A
    page that is null, empty or has no text gives an empty string. An own column
    ``text`` is replaced. All rows stay, repeated ones too.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            found = pa.array([main_text(page) for page in batch.column(html_column).to_pylist()], pa.string())
            names = [n for n in batch.schema.names if n != html_column]
            yield pa.record_batch([*(batch.column(n) for n in names), found], [*names, "text"])

    kept = pages.select(*[c for c in pages.columns if c not in ("text", html_column)], F.col(html_column).cast("string"))
    others = [f for f in kept.schema if f.name != html_column]
    return kept.mapInArrow(extract, StructType([*others, StructField("text", StringType())]))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
