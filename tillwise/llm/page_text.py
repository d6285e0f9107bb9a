"""Main text of web pages, with a style tree per site.

The pages of a host are merged into one tree of element paths (tag and class
from the root down).  A branch whose text is the same on most pages belongs to
the site, not to the article: its importance is the entropy of its contents
over the pages that have it, from 0 (always the same) to 1 (always different).
Branches of low importance are removed from every page of the host, and so is a
single element whose text most pages repeat in the same place of the tree.
Pages with the same text count once, and a page never loses all its text to
the tree.

Where a page marks its article (``article`` or ``main``), only that is read.
Asides, elements that are not article text by their tag, role or class (menus,
footers, adverts, forms, comments...), go everywhere.  Such a name can also
stand on a container (``has-sidebar``), so an element around the page's article
is no aside; nor is, on pages without one, an element named so that holds most
of the text.  The tree decides on what these contain.

White space inside a block becomes one space, and blocks are joined by one.  A
null page is empty and has an empty text; pages without a usable host share
one.  Repeated rows are read each.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graphs import small_side
from tillwise.llm.hashing import slices
from tillwise.session import materialize
from tillwise.sources.tables import read_table

#: Branches below this importance are removed ...
MIN_IMPORTANCE = 0.3
#: ... once so many pages of the host have them.
MIN_PAGES = 10

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z))""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("head nav footer aside form dialog menu select button object audio video canvas map".split())
_ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)")
_LAYOUT_WORD = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|global|has|icons?|inner|items?|left|links?|list|"
    r"main|media|outer|page|panel|posts?|primary|right|secondary|section|site|top|wrap|wrapper|\d+)")
#: Names of elements beside the article: such a word, alone or with words for its
#: place.  Other words (``social-policy``) make it a name of something else.
ASIDE_NAMES = re.compile(
    rf"(?:^|\s)(?:{_LAYOUT_WORD}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_LAYOUT_WORD}))*(?=\s|$)", re.I)
#: Articles with a smaller share of a page's text are teasers.
ARTICLE_SHARE = 1 / 3
#: An opening tag of the key closes an open element of these.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def names_in(attributes: str) -> str:
    """The class, id and role that a tag's attributes give."""
    return " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""


class Branch:
    """An open element: ``asides`` are the numbers of the asides it is in, and
    ``article`` is the number of its outermost article, or 0."""

    __slots__ = ("tag", "path", "asides", "article", "first")

    def __init__(self, tag: str, path: str, asides: tuple[int, ...], article: int, first: int):
        self.tag, self.path, self.asides, self.article, self.first = tag, path, asides, article, first


def read_page(page: str) -> tuple[list[str], list[tuple[str, int, int]]]:
    """The blocks of text of a page's article, or of the whole page if it marks
    none, and the branches (path, first and last block) that hold them.  Asides
    are left out."""
    blocks: list[tuple[str, int, tuple[int, ...]]] = []
    branches: list[tuple[str, int, int]] = []
    stack = [Branch("", "", (), 0, 0)]
    pieces: list[str] = []
    articles: list[tuple[int, ...]] = [()]
    named: list[bool] = []
    at = 0

    def end_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                blocks.append((text, stack[-1].article, stack[-1].asides))

    def close(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            gone = stack.pop()
            if len(blocks) > gone.first:
                branches.append((gone.path, gone.first, len(blocks)))

    while tag := TAG.search(page, at):
        if tag.start() > at:
            pieces.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1]:
                end = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE and not ASIDE_NAMES.search(names_in(tag[3])):
            if tag[1] and any(b.tag == name for b in stack[-1:]):
                close(len(stack) - 1)
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                close(depth)
            else:
                end_block()
            continue
        end_block()
        if name in VOID:
            continue
        above = stack[-1]
        if above.tag in CLOSES.get(name, {"p"}):
            close(len(stack) - 1)
            above = stack[-1]
        names = names_in(tag[3])
        asides, article = above.asides, above.article
        by_tag = name in ASIDE or name == "header" and not article
        if by_tag or names and ASIDE_NAMES.search(names):
            asides += (len(named),)
            named.append(not by_tag)
        if name in ARTICLE and not article:
            article = len(articles)
            articles.append(asides)
        stack.append(Branch(name, f"{above.path}/{name}" + (f".{names}" if names else ""), asides, article,
                            len(blocks)))
    pieces.append(page[at:])
    close(1)
    return _without_asides(blocks, branches, articles, named)


def _without_asides(blocks: list[tuple[str, int, tuple[int, ...]]], branches: list[tuple[str, int, int]],
                    articles: list[tuple[int, ...]], named: list[bool]) -> tuple[list[str], list[tuple[str, int, int]]]:
    """What :func:`read_page` returns, from all blocks of a page."""
    # The page's article is in the fewest asides; of several, the longest counts.
    sizes: Counter[tuple[int, ...]] = Counter()
    outside = 0
    for text, article, asides in blocks:
        if article and asides == articles[article]:
            sizes[asides] += len(text)
        elif not article and not asides:
            outside += len(text)
    marked = bool(sizes) and sum(sizes.values()) >= ARTICLE_SHARE * (outside + sum(sizes.values()))
    if marked:
        around = set(min(sizes, key=lambda a: (len(a), -sizes[a])))
    else:
        held = Counter()
        for text, _, asides in blocks:
            if all(named[a] for a in asides):
                held.update(dict.fromkeys((None, *asides), len(text)))
        around = {a for a in held if a is not None and 2 * held[a] > held[None]}
    stays = [around.issuperset(asides) and (article > 0 or not marked) for _, article, asides in blocks]
    before = [0, *accumulate(stays)]
    return ([b[0] for b, stay in zip(blocks, stays) if stay],
            [(path, before[first], before[last]) for path, first, last in branches if before[last] > before[first]])


def _content(blocks: list[str]) -> int:
    return hash(tuple(zlib.crc32(b.encode("utf-8", "replace")) for b in blocks))


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            rows = []
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                blocks, branches = read_page(page or "")
                text = _content(blocks)
                rows += {(host, path, _content(blocks[first:last]), text)
                         for path, first, last in [("", 0, len(blocks)), *branches]}
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                ["host", "path", "content", "text"])


def site_branches(pages: DataFrame) -> DataFrame:
    """The branches to remove, as an array ``paths`` per ``host``; a path with a
    content after it stands for the elements with that content only."""
    contents = materialize(
        pages.mapInArrow(_branches, "host string, path string, content long, text long").distinct()
        .groupBy("host", "path", "content").agg(F.count("*").alias("n")), "site-contents")
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    same = (contents.filter("path <> ''").groupBy("host", "path").agg(total.alias("pages"), entropy.alias("entropy"))
            .filter((F.col("pages") >= MIN_PAGES) & (F.col("entropy") < MIN_IMPORTANCE * F.log("pages")))
            .select("host", "path"))
    texts = contents.filter("path = ''").groupBy("host").agg(total.alias("texts")).filter(F.col("texts") >= MIN_PAGES)
    repeated = (contents.filter((F.col("path") != "") & (F.col("n") >= (1 - MIN_IMPORTANCE) * MIN_PAGES))
                .join(texts, "host").filter(F.col("n") >= (1 - MIN_IMPORTANCE) * F.col("texts"))
                .select("host", F.concat_ws(" ", "path", "content").alias("path")))
    return same.unionByName(repeated).groupBy("host").agg(F.collect_list("path").alias("paths"))


def main_text(page: str, removed: frozenset[str] = frozenset()) -> str:
    """The article of one page, without the ``removed`` branches of its site."""
    blocks, branches = read_page(page)
    stays = [True] * len(blocks)
    if removed:
        for path, first, last in branches:
            if path in removed or f"{path} {_content(blocks[first:last])}" in removed:
                stays[first:last] = [False] * (last - first)
    return " ".join(compress(blocks, stays) if any(stays) else blocks)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = [main_text(page or "", frozenset(paths or ())) for page, paths in
                     zip(part.column("html").to_pylist(), part.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("page"), pa.array(texts, pa.string())], ["page", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main ``text`` beside the struct column ``page`` (with ``url`` and
    ``html``) of ``pages``."""
    rows = pages.select("page", "page.html", F.lower(F.regexp_extract(
        F.coalesce("page.url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host"))
    removed = materialize(site_branches(rows.select("host", "html")), "site-branches")
    slim = pages.schema["page"].dataType
    kept = [f.name for f in slim if f.name != "html"]
    kind = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in slim if f.name != "html")
    return (rows.join(small_side(removed, "paths"), "host", "left")
            .select(F.struct(*[F.col(f"page.`{c}`") for c in kept]).alias("page"), "html", "paths")
            .mapInArrow(_texts, f"page struct<{kind}>, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages.select(F.struct("page_id", "url", "html").alias("page"))).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
