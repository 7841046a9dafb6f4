"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. The lengths of the lines
are summed over a sliding window; running text starts where that sum surges and
ends where it dives, and every such stretch is kept. Regions that page structure
marks as something else (menus, notices, forms, comments) are left out before,
so they do not part the text around them. Lines that consist of links count as
empty. Where a page declares its main content, lines there weigh more, enough to
count as running text by themselves, and lines elsewhere weigh nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines per window, and the window sum that counts as running text.
WINDOW = 3
SURGE = 60

# Quotes hold a value only right after an equals sign.
ATTRIBUTES = r"""(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')|=)*+"""
TOKEN = re.compile(rf"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b
    {ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTES})(?:>|\Z)
  | <[!?/][^>]*(?:>|\Z)
    """, re.VERBOSE | re.IGNORECASE | re.DOTALL)

BLOCKS = frozenset("""
    address article aside blockquote body center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li
    main menu nav ol option p pre section select summary table tbody td tfoot
    th thead tr ul""".split())
EMPTY = frozenset("""
    area base br col embed hr img input link meta param source track
    wbr""".split())
OTHER_CONTENT = frozenset("""
    aside button dialog footer form menu nav select""".split())
MAIN_CONTENT = frozenset(["article", "main"])
# A form that holds one of these before it ends is the page's frame.
FRAMED = re.compile(r"<(?:article|main|h1|/form)\b", re.IGNORECASE)

# Elements whose end tag may be left out: the start tags that end them, and the
# elements inside them in which those start tags belong to something else.
SECTIONS = frozenset(["tbody", "tfoot", "thead"])
LISTS = frozenset(["menu", "ol", "ul"])
TABLE = frozenset(["table"])
OPTIONAL_END = {
    "p": (BLOCKS - {"option", "select"}, frozenset(["button"])),
    "li": (frozenset(["li"]), LISTS),
    **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt"]),
                                   frozenset(["dl"]))),
    "option": (frozenset(["optgroup", "option"]), frozenset()),
    **dict.fromkeys(["td", "th"], (SECTIONS | {"td", "th", "tr"}, TABLE)),
    "tr": (SECTIONS | {"tr"}, TABLE),
    **dict.fromkeys(SECTIONS, (SECTIONS, TABLE)),
}

# Words in class, id or role that name something other than the article.
OTHER_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright disqus footer header masthead menu modal nav navbar
    navigation newsletter notice notices pagination popup promo promoted
    promotion related reply replies respond share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split())
# Names of the article's own parts when they stand inside it.
OWN_PARTS = frozenset(["header", "masthead"])
# A reader comment may be an article of its own.
COMMENT_NAMES = frozenset(["comment", "comments", "replies", "reply"])
# "has-sidebar" and "no-menu" describe an element that holds other content.
DESCRIBED = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*
    (?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.VERBOSE | re.IGNORECASE)


@dataclass
class Line:
    """The text of one block; ``linked`` counts its characters in links."""

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    declared: bool = False
    text: str = ""


class SkippedElement:
    """An element of other content, up to where HTML ends it."""

    def __init__(self, name: str):
        self.name = name
        self.next, self.holders = OPTIONAL_END.get(name, ((), (name,)))
        self.held = 0
        self.inside: Counter[str] = Counter()

    def ended_by(self, name: str, closing: bool) -> bool:
        """Whether this tag, the next one in the page, ends the element."""
        if name in self.holders:
            if closing and not self.held:
                return True
            self.held += -1 if closing else 1
            return False
        if self.held or self.name not in OPTIONAL_END:
            return False
        if name == self.name and closing or name in self.next and not closing:
            return True
        if name not in BLOCKS or name == "p":
            return False
        # The end tag of a block that began outside ends all within that block.
        if closing and not self.inside[name]:
            return True
        self.inside[name] += -1 if closing else 1
        return False


def _is_other(name: str, attributes: str, in_main: bool) -> bool:
    if name in OTHER_CONTENT or (name == "header" and not in_main):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    others = (COMMENT_NAMES if name == "article" else
              OTHER_NAMES - OWN_PARTS if in_main else OTHER_NAMES)
    return any(word in others for found in NAMED.findall(attributes)
               for word in re.split(r"[^a-z]+", DESCRIBED.sub(
                   "", "".join(found).lower())))


def _is_frame(page: str, start: int) -> bool:
    """Whether the form that starts here holds the page's content."""
    found = FRAMED.search(page, start)
    return bool(found) and not found[0].startswith("</")


def page_lines(page: str) -> list[Line]:
    """The lines of a page, without regions of other content."""
    lines, line = [], Line()
    skipped = None
    main = linked = at = 0

    def end_line():
        nonlocal line
        lines.append(line)
        line = Line(declared=main > 0)

    for token in TOKEN.finditer(page):
        if not skipped and token.start() > at:
            piece = page[at:token.start()]
            line.pieces.append(piece)
            line.linked += len(piece) if linked else 0
        at = token.end()
        name = (token["name"] or "").lower()
        closing = bool(token["close"])
        if not name:
            continue
        if skipped:
            if not skipped.ended_by(name, closing):
                continue
            skipped = None
        if not closing and name not in EMPTY and _is_other(
                name, token["attributes"], main > 0) and not (
                name == "form" and _is_frame(page, at)):
            end_line()
            skipped = SkippedElement(name)
        elif name in BLOCKS:
            if name in MAIN_CONTENT:
                end_line()
                main = max(0, main + (-1 if closing else 1))
                line.declared = main > 0
            elif line.pieces:
                end_line()
            linked = 0
        elif name == "a":
            linked = 0 if closing else 1
        elif name == "br":
            line.pieces.append(" ")
    if not skipped:
        line.pieces.append(page[at:])
    lines.append(line)
    return lines


def extract_main_text(page: str | None) -> str:
    """The article's blocks, joined by line breaks; empty if there is none.

    Character references are decoded and white space inside a block becomes
    one space.
    """
    lines = page_lines(page or "")
    for line in lines:
        line.text = " ".join(html.unescape("".join(line.pieces)).split())
    lines = [line for line in lines if line.text]
    declares = any(line.declared for line in lines)

    def weight(line: Line) -> int:
        if declares:
            return SURGE + len(line.text) if line.declared else 0
        return len(line.text) if 2 * line.linked < len(line.text) else 0

    weights = [weight(line) for line in lines]
    kept, running = set(), False
    for place in range(len(lines)):
        surges = sum(weights[place:place + WINDOW]) >= SURGE
        if surges or running:  # the window of the dive still belongs to it
            kept.update(range(place, min(place + WINDOW, len(lines))))
        running = surges
    if not kept:  # a page without running text: all of its own lines
        kept = range(len(lines))
    return "\n".join(lines[place].text for place in sorted(kept)
                     if weights[place])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text``, instead of a
    column of that name. Null and empty pages have an empty text."""
    kept = [name for name in pages.columns if name not in ("html", "text")]

    def extract_batches(batches):
        for batch in batches:
            texts = pa.array([extract_main_text(page.as_py())
                              for page in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in kept], texts],
                names=[*kept, "text"])

    rows = pages.select(*kept, F.col("html"))
    schema = pages.select(*kept, F.col("html").cast("string").alias("text"))
    return rows.mapInArrow(extract_batches, schema.schema)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_pages(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long")
        .alias("n_chars"))
