"""The main text of web pages by consensus of their host.

Pages of one host share a template.  Each page is read into blocks of text with the containers
around them; menus, headers, footers, sidebars, notices, adverts, forms and comments are left out by
what their tags and classes say.  The page then names the container that holds its article, as a
generalised path of tags and classes.  The paths are counted per host in Spark, and every page is
read again with the path that won on its host, or with its own where it lacks that one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, small_batches

#: Pages of one host that a task reads at most; fewer if that is more than one in ``ALL_SHARES`` of all pages.
HOST_PAGES = 5000
ALL_SHARES = 400

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\s*\Z")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is no text of the page, with their end tags.  Without an end tag, only those in
#: ``ENDLESS`` run to the end of the page; of the others just the start tag is left out.
HIDDEN = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE) for tag in
          "script style noscript template textarea select button svg iframe title".split()}
ENDLESS = frozenset("script style textarea".split())
#: Elements that hold other blocks, and so can hold an article.
CONTAINERS = frozenset("html body main article section div td nav header footer aside form".split())
#: Elements that stand apart from the text around them.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th blockquote pre "
                                "figure figcaption hr address fieldset details summary center".split())
#: Elements that end where one of these starts beside them.
IMPLIED_ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                "th": {"td", "th", "tr"}}
#: Elements and words in class or id names that mark what is not the article.
SIDE_TAGS = frozenset("nav header footer aside form".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs byline comment comments consent "
    "contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Words that make a known compound with one of those, as in ``site-footer`` or ``related-posts``.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons container fixed icons inner item items left links list "
    "main outer panel posts primary right secondary site slot sticky thread top wrap wrapper".split())
#: Words that tell what a compound is about when they end it, as in ``user-comments``.
SIDE_ENDINGS = frozenset("ads advert adverts breadcrumb breadcrumbs comment comments disqus footer menu modal navbar newsletter "
                         "pagination popup replies sidebar toolbar widget".split())
_WHOLE = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _names(more: str) -> list[str]:
    return [w.lower() for m in _NAMES.finditer(more) for w in (m[2] or m[3] or m[4] or "").split()]


def _is_side_name(name: str) -> bool:
    """Whether a class or id is a side word, a compound of side and layout words only, or one that ends in a
    telling word: ``related-posts`` and ``user-comments`` are, ``related-work`` is not."""
    words = [w for w in re.split(r"[-_\d]+", name) if w]
    return not SIDE_WORDS.isdisjoint(words) and (words[-1] in SIDE_ENDINGS or all(
        w in SIDE_WORDS or w in LAYOUT_WORDS for w in words))


def _is_side(tag: str, names: list[str]) -> bool:
    return tag in SIDE_TAGS or tag not in _WHOLE and any(map(_is_side_name, names))


def read_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's blocks outside menus and the like: containers around them, text, linked characters."""
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, its step in a path if a container, whether it is aside from the article
    text: list[str] = []
    linked, in_link, heading, at = 0, False, False, 0
    unended: set[str] = set()  # hidden elements without any further end tag

    def end_block() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            path = tuple(step for _, step, _ in stack if step)
            aside = [tag for tag, _, side in stack if side]
            in_article = any(tag in ("article", "main") for tag, _, _ in stack)
            if not aside or aside == ["header"] and heading and in_article:
                found.append((path, line, linked))
        linked = 0

    while m := _TOKEN.search(page, at):
        if m.start() > at:
            text.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m["tag"] or "").lower()
        empty = bool(tag) and not m["close"] and bool(_SELF_CLOSED.search(m["more"]))
        if tag in HIDDEN:
            if not m["close"] and not empty and tag not in unended:
                end = HIDDEN[tag].search(page, at)
                if end:
                    at = end.end()
                elif tag in ENDLESS:
                    at = len(page)
                else:
                    unended.add(tag)
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m["close"] and not empty
        elif tag in BLOCKS:
            end_block()
            heading = tag in _HEADINGS and not m["close"]
            if not m["close"]:
                while stack and tag in IMPLIED_ENDS.get(stack[-1][0], ()):
                    stack.pop()
                if not empty and tag != "hr":
                    names = _names(m["more"])
                    step = ".".join([tag, *sorted({re.sub(r"\d+", "0", n) for n in names})]) if tag in CONTAINERS else ""
                    stack.append((tag, step, _is_side(tag, names)))
            else:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
                    if stack[i][1] and stack[i][0] != "td" and tag not in CONTAINERS:
                        break  # a stray end tag does not end what its container is in
    text.append(page[at:])
    end_block()
    return found


def article_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> str | None:
    """The container that holds the article, as a path: the best ``article`` or ``main`` element, or else the
    innermost container with all the text that is not links, headings and short paragraphs too."""
    weights: dict[tuple[str, ...], int] = {}
    total = 0
    for path, line, linked in blocks:
        weight = max(0, len(line) - 2 * linked)
        total += weight
        for depth in range(1, len(path) + 1):
            weights[path[:depth]] = weights.get(path[:depth], 0) + weight
    named = [p for p in weights if p[-1].split(".")[0] in ("article", "main") and weights[p] >= total / 2]
    best = max(named, key=lambda p: (weights[p], -len(p))) if named else \
        max((p for p in weights if weights[p] == total), key=len, default=())
    return ">".join(best) or None


def main_text(blocks: list[tuple[tuple[str, ...], str, int]], path: str | None) -> str:
    """The lines inside the container ``path``, or inside the page's own best one, or all of them."""
    for wanted in (path, article_path(blocks)):
        if wanted:
            steps = tuple(wanted.split(">"))
            lines = [line for around, line, _ in blocks if around[:len(steps)] == steps]
            if lines:
                return "\n".join(lines)
    return "\n".join(line for _, line, _ in blocks)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        paths = [article_path(read_blocks(page.as_py() or "")) for page in batch.column("html")]
        yield pa.record_batch([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [main_text(read_blocks(page.as_py() or ""), path.as_py())
                 for page, path in zip(batch.column("html"), batch.column("path"))]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                              ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by a line feed.  NULL or empty html, and pages without text outside menus and the
    like, give an empty text.  Pages with a NULL url or one without a host vote together.  Of paths with
    equally many votes the one that sorts first wins.  Repeated rows are kept.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_vote, "host string, path string").groupBy("host", "path").count()
    votes = Stage(pages.sparkSession, "page-text").write(votes, "votes")
    by_votes = F.when(F.col("path").isNotNull(), F.struct((-F.col("count")).alias("votes"), "path"))
    hosts = votes.groupBy("host").agg(F.min(by_votes).alias("best"), F.sum("count").alias("pages"))
    each = votes.agg(F.least(F.lit(HOST_PAGES), F.ceil(F.sum("count") / ALL_SHARES)).alias("each")).scalar()
    hosts = hosts.select("host", "best.path", F.ceil(F.col("pages") / each).cast("int").alias("shares"))
    # The pages of a busy host are dealt over many tasks, so its one short row of the winning path is repeated.
    # There is at most one busy host for HOST_PAGES pages, or ALL_SHARES of them.
    winners = hosts.select("host", "path", F.explode(F.sequence(F.lit(1), "shares")).alias("share"))
    busy = hosts.where("shares > 1").select("host", "shares")
    share = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("shares", F.lit(1))).cast("int") + 1
    dealt = pages.join(F.broadcast(busy), "host", "left").withColumn("share", share)
    placed = dealt.join(winners, ["host", "share"], "left").select("page_id", "url", "html", "path")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    texts = placed.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return extract_pages(read_input(spark, base, "pages"))
