"""Main text of web pages, without the template of their site.

Each page is read into a tree of elements. The hash of every subtree is
counted per host, and a subtree that many pages of a host share is template
and goes, as do elements that hold menus, notices, forms and the like by their
name, role or class. What is left of the article is joined block by block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.recurring import BROADCAST_SITES, recurring_parts
from finlake.llm.tables import broadcast_if_small, read_table
from finlake.llm.words import in_slices

#: A subtree is template when this many different pages of a host hold it, and more than this share of them.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.5

#: Elements that never hold article text.
DROPPED = set("head script style noscript template nav footer aside form button select iframe svg canvas object audio video dialog menu".split())
#: Elements without content, and those whose content is not markup.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noscript xmp".split())
#: Elements that end a block of text where they start and end.
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that close an open element of these names.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class or id, and roles, of elements beside the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup "
    "modal overlay newsletter subscribe subscription signup sidebar widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "footer masthead toolbar comment comments respond replies disqus related recommended share sharing social skip search complementary "
    "contentinfo dialog".split()
)

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|[^<]+|<", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Parts of class names that tell a state of the page, not what the element holds.
STATES = set("has with without no is not open opened closed enabled disabled on off".split())
#: Elements that hold the article or the whole page, whatever their classes say.
KEPT = set("html body main article".split())


class Element:
    __slots__ = ("beside", "children", "hash", "name", "parent")

    def __init__(self, name: str, parent: Element | None, attributes: str = ""):
        self.name, self.parent, self.hash = name, parent, 0
        self.children: list[Element | str] = []
        self.beside = name in DROPPED or (bool(attributes) and _is_beside(name, attributes))


def _is_beside(name: str, attributes: str) -> bool:
    """Whether an element is hidden, or stands beside the article by its role, its id or one of its classes."""
    values = {key.lower(): (a or b or c).lower() for key, a, b, c in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")):
        return True
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split() if name not in KEPT else ()
    parts = (set(re.split(r"[^a-z]+", one)) for one in names)
    return any(STATES.isdisjoint(one) and not BESIDE.isdisjoint(one) for one in parts)


def parse(page: str) -> Element:
    """The page as a tree; open elements are closed as browsers do, stray end tags are passed over."""
    root = at = Element("", None)
    position, end = 0, len(page)
    while position < end:
        token = _TOKEN.match(page, position)
        position, name = token.end(), (token[2] or "").lower()
        if not name:
            if not token[0].startswith("<") or token[0] == "<":
                at.children.append(token[0])
        elif token[1]:
            to = at
            while to.parent and to.name != name:
                to = to.parent
            at = to.parent or at
        else:
            closed = CLOSES.get(name, {"p"} if name in BLOCKS else ())
            to = at
            while to.parent and to.name not in closed and (to.name not in BLOCKS or to.name == "p"):
                to = to.parent
            if to.name in closed:
                at = to.parent
            element = Element(name, at, token[3])
            at.children.append(element)
            if name in RAW:
                close = re.compile(rf"</{name}[^>]*>", re.IGNORECASE).search(page, position)
                element.children.append(page[position : close.start() if close else end])
                position = close.end() if close else end
            elif name not in VOID and not token[3].endswith("/"):
                at = element
    return root


def all_elements(root: Element) -> list[Element]:
    """Every element, parents first."""
    found = [root]
    for element in found:
        found += [child for child in element.children if isinstance(child, Element)]
    return found


def hash_subtrees(root: Element) -> list[Element]:
    """Give each element with text the hash of its names and texts; return these elements."""
    elements = all_elements(root)
    for element in reversed(elements):
        parts = [str(c.hash) if isinstance(c, Element) else " ".join(c.split()) for c in element.children]
        text = "\x1f".join(part for part in parts if part and part != "0")
        element.hash = (xxhash.xxh3_64_intdigest(f"{element.name}\x1e{text}") // 2 or 1) if text else 0
    return [element for element in elements if element.hash]


def _text_lengths(root: Element) -> dict[Element, int]:
    """Characters of text below each element, without what scripts and styles hold."""
    lengths: dict[Element, int] = {}
    for element in reversed(all_elements(root)):
        texts = () if element.name in RAW else element.children
        lengths[element] = sum(lengths[c] if isinstance(c, Element) else len(c.strip()) for c in texts)
    return lengths


def main_text(page: str, template: Iterable[int] = ()) -> str:
    """The article's blocks, joined by an empty line.

    That is the text inside `article` elements, or that inside `main` where it
    is more than twice as long, as when only a teaser is marked as an article.
    Without either it is the text of the whole body. A form that holds most of
    the page's text is a frame around the page and no form to fill in.
    """
    root, known = parse(page), set(template)
    forms = [element for element in all_elements(root) if element.name == "form"]
    if forms:
        lengths = _text_lengths(root)
        for form in forms:
            form.beside &= 2 * lengths[form] <= lengths[root]
    if known:
        for element in hash_subtrees(root):
            element.beside |= element.hash in known and element.parent is not None
    article, main = (_joined(root, {name}) for name in ("article", "main"))
    if article or main:
        return main if len(main) > 2 * len(article) else article
    return _joined(root, {""})


def _joined(root: Element, names: set[str]) -> str:
    blocks: list[str] = []
    for element in _outermost(root, names):
        _add_blocks(element, blocks)
    return "\n\n".join(blocks)


def _outermost(root: Element, names: set[str]) -> Iterator[Element]:
    waiting = [root]
    while waiting:
        element = waiting.pop()
        if element.beside:
            continue
        if element.name in names:
            yield element
        else:
            waiting += [c for c in reversed(element.children) if isinstance(c, Element)]


def _add_blocks(top: Element, blocks: list[str]) -> None:
    """Append the text of each block under an element, in page order."""
    line: list[str] = []

    def close() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    inside_article = top.name in {"article", "main"}
    waiting: list[Element | str | None] = [top]
    while waiting:
        node = waiting.pop()
        if node is None:
            close()
        elif isinstance(node, str):
            line.append(node)
        elif node.name == "br":
            line.append(" ")
        elif node.beside or node.name == "header" and not (inside_article and any(e.name == "h1" for e in all_elements(node))):
            if node.name in BLOCKS:
                close()
        elif node.name in BLOCKS:
            close()
            waiting += [None, *reversed(node.children)]
        else:
            waiting += reversed(node.children)
    close()


def _subtree_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(site, part, identity) of each page's subtrees and part 0 for the page itself; only exact copies have equal identities."""
    for batch in in_slices(batches):
        rows, parts, identities = [], [], []
        for row, page in enumerate(batch["html"].to_pylist()):
            root = parse(page or "")
            own = {e.hash for e in hash_subtrees(root) if e.parent} | {0}
            rows += [row] * len(own)
            parts += own
            identities += [root.hash] * len(own)
        yield pa.RecordBatch.from_arrays([batch["site"].take(pa.array(rows, pa.int64())), pa.array(parts, pa.int64()), pa.array(identities, pa.int64())], ["site", "part", "identity"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = [main_text(page or "", template or ()) for page, template in zip(batch["html"].to_pylist(), batch["recurring"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """pages (url, html and others) with the main text of each, and without the html.

    A page without html has an empty text; pages without a host form one site.
    Repeated rows each get a row, and a `text` of pages is replaced.
    """
    own = pages.drop("text")
    rest = [c for c in own.columns if c != "html"]
    host = F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#]*)", 1)).alias("site")
    placed = own.select(F.struct(*(f"`{c}`" for c in rest)).alias("row"), host, "html")
    parts = placed.select("site", "html").mapInArrow(_subtree_rows, "site string, part bigint, identity bigint")
    template = broadcast_if_small(recurring_parts(parts, TEMPLATE_PAGES, TEMPLATE_SHARE), BROADCAST_SITES).withColumnRenamed("site", "of_site")
    joined = placed.join(template, F.col("site").eqNullSafe(F.col("of_site")), "left").select("row", "html", "recurring")
    texts = joined.mapInArrow(_texts, f"row {placed.schema['row'].dataType.simpleString()}, text string")
    return texts.select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
