"""Main text of web pages, with a style tree per site.

The pages of one host are laid over each other by their markup: what stands under the same path of elements is one branch. A
branch whose text and form are alike from page to page is part of the site's frame, one that differs belongs to the pages.
Both are measured by entropy, and branches of low importance are cut from each page. Elements that
say by their name or class what they are (menus, adverts, forms, comments) need no measuring.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.llm.common import stage

#: A comment, a tag with its attributes, or a declaration.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements without an end tag, elements that hold no markup, and elements that start a new block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold the article, and words in class, id or role that say the same.
ASIDE = frozenset("aside button dialog footer form head iframe input menu nav noscript object script select style svg template textarea title".split())
LABELS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
menu nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe
toolbar widget ad-banner comment-list comments-area comment-respond cookie-banner cookie-consent cookie-notice main-navigation nav-menu related-posts
share-buttons site-footer site-header site-navigation social-links widget-area""".split())
BODY = frozenset(("article", "main"))


@dataclass
class Block:
    """A block of text: its branch (hash of the path of elements), form (hash of the tags inside), and what its markup says.

    ``wrapped`` counts the labels and forms around the article or main element that holds it.
    """

    text: str
    branch: int
    form: int
    aside: bool
    article: bool
    wrapped: int


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in page order, character references decoded and white space made single.

    Unclosed and stray tags are accepted; an end tag closes what is open inside its element.
    """
    found: list[Block] = []
    stack: list[tuple[str, int, bool, int, bool, int]] = [("", 0, False, 0, False, 0)]
    pieces: list[str] = []
    inside: list[str] = []
    at = 0

    def finish() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            _, branch, aside, labels, article, wrapped = stack[-1]
            found.append(Block(text, branch, xxhash.xxh32_intdigest(" ".join(inside)), aside or labels > 0, article, wrapped))
        pieces.clear()
        inside.clear()

    while match := MARKUP.search(page, at):
        pieces.append(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in BLOCKS:
            finish()
        elif tag == "br":
            pieces.append(" ")
        else:
            inside.append(tag)
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if tag in BLOCKS or not any(name in BLOCKS for name, *_ in stack[depth:]):
                    del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if tag in VOID or match[3].endswith("/"):
            continue
        if tag in BLOCKS and stack[-1][0] in ("p", "b", "i", "a", "span", "em", "strong"):
            while len(stack) > 1 and stack[-1][0] in ("p", "b", "i", "a", "span", "em", "strong"):
                stack.pop()
        elif tag in ("li", "td", "th", "tr", "dd", "dt", "option") and stack[-1][0] == tag:
            stack.pop()
        outer, branch, aside, labels, article, wrapped = stack[-1]
        names = " ".join("".join(x) for x in NAMED.findall(match[3])).lower()
        # A form right below the body holds the whole page, and a header inside an article holds its headline.
        if tag == "form":
            labels += outer != "body"
        elif tag not in ("html", "body"):
            labels += not LABELS.isdisjoint(set(names.split()) - ({"header"} if article else set()))
            aside = aside or tag in ASIDE or (tag == "header" and not article)
        if tag in BODY:
            article, wrapped, labels = True, wrapped + labels, 0
        label = f"{branch} {tag} {names}" if tag in BLOCKS else ""
        stack.append((tag, xxhash.xxh3_64_intdigest(label) - (1 << 63) if label else branch, aside, labels, article, wrapped))
    pieces.append(page[at:])
    finish()
    return found


def style_tree(pages: DataFrame, form_weight: float = 0.1) -> DataFrame:
    """Importance of each branch of each host: host, branch, pages, importance (0 to 1).

    A text that ``n`` of the ``m`` pages share has entropy log(n) / log(m); content is important as far as its texts
    have little. Form is important as far as the tags inside differ between pages. Pages of a host with the same text, apart from what their
    markup sets aside, are copies and count as one. ``pages``: host, html.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, page in enumerate(batch["html"]):
                found = blocks(page.as_py() or "")
                content = xxhash.xxh3_64_intdigest("\n".join(b.text for b in found if not b.aside)) - (1 << 63)
                rows += [(i, *x, content) for x in {(b.branch, xxhash.xxh3_64_intdigest(b.text) - (1 << 63), b.form) for b in found}]
            at, *values = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch["host"].take(pa.array(at, pa.int64())), *(pa.array(x, pa.int64()) for x in values)],
                                             ["host", "branch", "text", "form", "content"])

    seen = pages.select("host", "html").mapInArrow(read, "host string, branch long, text long, form long, content long")
    seen = stage(seen.groupBy("host", "branch", "text", "form").agg(F.count_distinct("content").alias("n")), "site-blocks")

    def shared(by: str) -> DataFrame:
        n = seen.groupBy("host", "branch", by).agg(F.sum("n").alias("n")).groupBy("host", "branch")
        return n.agg(F.sum("n").alias("pages"), (F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(f"{by}_shared"))

    both = shared("text").join(shared("form").drop("pages"), ["host", "branch"])
    scale = F.log(F.greatest("pages", F.lit(2)))
    return both.select("host", "branch", "pages", (
        (1 - form_weight) * (1 - F.col("text_shared") / scale) + form_weight * (1 - F.col("form_shared") / scale)).alias("importance"))


def main_text(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """Main text of every page: page_id, url and text, its blocks joined by line feeds.

    Left out is what its markup marks as no part of the article, and, outside article and main elements, every branch that at least
    ``least_pages`` blocks of the host show with an importance below ``least_importance``. A label or form around an article leaves it out only
    if the page has another with fewer of them around it, as comments and related articles have. Null or empty
    pages have an empty text; pages without a host are one site; repeated rows stay; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    frame = (style_tree(rows).where((F.col("importance") < least_importance) & (F.col("pages") >= least_pages))
             .groupBy("host").agg(F.collect_list("branch").alias("frame")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, frame in zip(batch["html"], batch["frame"], strict=True):
                cut = set(frame.as_py() or ())
                own = [b for b in blocks(page.as_py() or "") if not b.aside]
                least = min((b.wrapped for b in own if b.article), default=0)
                texts.append("\n".join(b.text for b in own if (b.wrapped == least if b.article else b.branch not in cut)))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (rows.join(stage(frame, "site-frames"), "host", "left").select("page_id", "url", "html", "frame")
            .mapInArrow(extract, f"page_id {kind}, url string, text string"))
