"""Main text of web pages, without the templates of their sites.

Every block-level element is a subtree with a hash of its tag and text. Subtrees are counted per host
in Spark, once for each different page; one that recurs on at least half of a host's pages, and
on LEAST_PAGES of them, belongs to the site's template and is deleted wherever it stands. What a page
itself marks as navigation, footer, advert, form, notice or reader comment goes too. Inside an
article, names such as "related" or "search" can be those of its own sections, so there only adverts,
reader comments and plainly named boxes such as "share-buttons" go by their names. Some sites put the whole page
into one form, so an article in a form is still the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.sharing import small_batches, small_side, stored

LEAST_PAGES = 10
LEAST_SHARE = 0.5
PAGES_AT_A_TIME = 200

#: Elements whose text isn't part of a page's own text.
DROPPED = frozenset(
    "head nav footer aside form script style noscript template svg annotation annotation-xml iframe object button select textarea dialog menu "
    "audio video canvas map datalist".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table "
    "caption thead tbody tfoot tr td th figure figcaption form fieldset address hr details summary dialog menu".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold characters only, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: An element of the second kind ends an open one of the first.
CLOSED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_SIDE_WORD = (
    r"(?:ads?|advert|advertisement|sponsor(?:ed)?|banner|sidebar|cookies?|consent|gdpr|notice|comments?|disqus|nav|navbar|"
    r"navigation|menu|breadcrumbs?|footer|masthead|share|sharing|social|related|recommended|promo|newsletter|subscribe|"
    r"popup|modal|login|signup|search|pagination|complementary|contentinfo)"
)
#: Class names, ids and roles of parts outside articles that aren't the page's own text.
SIDE_PART = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|user|reader|post|global)[-_])?"
    rf"{_SIDE_WORD}(?:[-_](?:{_SIDE_WORD}|bar|box|wrapper|container|links|widget))*",
    re.I,
)
#: The same inside articles, after the element's tag.
SIDE_PART_OF_ARTICLE = re.compile(
    r"(?:div|section|ol|ul|li) (?:(?:user|reader|post)[-_])?(?:comments?(?:[-_](?:list|thread|section|area))?|disqus_thread)|"
    r"(?:div|section|ins) (?:ads?|advert|advertisement)(?:[-_](?:slot|unit|box|banner|container|wrapper))?|"
    r"(?:div|section|ul) (?:(?:share|sharing|social)[-_](?:buttons|links|bar|icons)|related[-_](?:posts|articles|stories|links)|"
    r"newsletter(?:[-_](?:signup|box|banner))?)",
    re.I,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


@dataclass
class Element:
    tag: str
    side: bool  # it or an element around it isn't main text
    article: bool  # it or an element around it is an article or the main part
    first: int  # block
    form: bool = False  # it isn't main text only because it stands in a form


@dataclass
class Page:
    """``blocks`` of text in page order, and ``subtrees`` (hash, first block, end)."""

    blocks: list[str]
    articles: list[bool]
    subtrees: list[tuple[int, int, int]]

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The blocks outside template subtrees; those of articles only, if they hold most of that text."""
        gone = {i for h, a, b in self.subtrees if h in template for i in range(a, b)}
        left = [(t, a) for i, (t, a) in enumerate(zip(self.blocks, self.articles)) if i not in gone]
        only = 2 * sum(len(t) for t, a in left if a) > sum(len(t) for t, _ in left)
        return "\n\n".join(t for t, a in left if a >= only)


def _is_side(tag: str, attributes: str, inside: bool) -> bool:
    if tag in DROPPED or tag == "header" and not inside:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _NOT_SHOWN.search(value):
            return True
        if name in ("class", "id", "role") and tag not in HEADINGS:
            if any(SIDE_PART_OF_ARTICLE.fullmatch(f"{tag} {n}") if inside else SIDE_PART.fullmatch(n) for n in value.split()):
                return True
    return False


def parse_page(html: str) -> Page:
    """Blocks and subtrees of a page; markup that is cut off or badly nested is read as far as it goes."""
    page, words = Page([], [], []), []
    stack = [Element("", False, False, 0)]

    def end_block() -> None:
        if words:
            text = " ".join(unescape("".join(words)).split())
            words.clear()
            if text:
                page.blocks.append(text)
                page.articles.append(stack[-1].article)

    def close(depth: int) -> None:
        """End all elements from ``depth`` on."""
        if any(e.tag in BLOCKS for e in stack[depth:]):
            end_block()
        for e in reversed(stack[depth:]):
            end = len(page.blocks)
            if e.tag in BLOCKS and end > e.first:
                name = e.tag + "\0" + "\0".join(page.blocks[e.first : end])
                page.subtrees.append((xxhash.xxh64_intdigest(name) - (1 << 63), e.first, end))
        del stack[depth:]

    at, n = 0, len(html)
    while at < n:
        token = _TOKEN.search(html, at)
        if not stack[-1].side:
            words.append(html[at : token.start() if token else n])
        if not token:
            break
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        if not tag:
            continue
        if token[1] or token[4]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].tag, ()):
            close(len(stack) - 1)
        if tag in BLOCKS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in BLOCKS), 0)
            if depth and stack[depth].tag == "p":  # inline elements left open don't keep a paragraph open
                close(depth)
            end_block()
        elif tag in ("br", "img"):
            words.append(" ")
        attributes = token[3] or token[6] or ""
        if tag in EMPTY:
            continue
        outer = stack[-1]
        main = tag in ("article", "main")
        of_form = main and outer.form and not outer.article
        marked = _is_side(tag, attributes, outer.article)
        side = marked or outer.side and not of_form
        form = side and (outer.form and not marked or tag == "form" and not outer.side)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else n
            continue
        stack.append(Element(tag, side, outer.article or main and not side, len(page.blocks), form))
    close(1)
    end_block()
    return page


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Page]]]:
    for batch in batches:
        for at in range(0, len(batch), PAGES_AT_A_TIME):
            part = batch.slice(at, PAGES_AT_A_TIME)
            yield part, [parse_page(html or "") for html in part.column("html").to_pylist()]


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): hashes of the subtrees that recur on the pages of each host.

    Pages of a host with the same text count once, so copies of a page aren't taken for its
    template. At least half of the pages must have a subtree, which bounds the list by twice
    the subtrees of an average page. ``pages`` has host and html.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, parsed in _pages(batches):
            whole = [xxhash.xxh64_intdigest("\0".join(p.text().split("\n\n")[1:] or p.blocks)) - (1 << 63) for p in parsed]
            trees = [sorted({h for h, _, _ in p.subtrees}) for p in parsed]
            yield pa.record_batch(
                [part.column("host"), pa.array(whole, pa.int64()), pa.array(trees, pa.list_(pa.int64()))], ["host", "page", "trees"]
            )

    found = pages.select("host", "html").mapInArrow(run, "host string, page bigint, trees array<bigint>")
    found = stored(found.dropDuplicates(["host", "page"]), "page-subtrees")
    hosts = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    trees = found.select("host", F.explode("trees").alias("tree")).groupBy("host", "tree").agg(F.count("*").alias("n"))
    often = (F.col("n") >= LEAST_PAGES) & (F.col("n") >= F.col("pages") * LEAST_SHARE)
    return trees.join(hosts, "host").where(often).groupBy("host").agg(F.collect_list("tree").alias("template"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Columns: page_id, url, text and n_chars. Blocks stand in page order with an empty line between
    them; white space inside a block is one space, and character references are decoded. Null
    html and pages without main text give an empty text. Pages without a host share the empty
    one. Rows that repeat an id give a row each; other columns are ignored.
    """
    small_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z]+://([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    templates = small_side(stored(site_templates(pages), "site-templates"), 100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, parsed in _pages(batches):
            texts = [p.text(frozenset(t or ())) for p, t in zip(parsed, part.column("template").to_pylist())]
            n_chars = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), n_chars], ["page_id", "url", "text", "n_chars"]
            )

    rows = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all ``pages`` of a folder."""
    return page_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
