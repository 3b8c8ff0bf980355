"""The main text of web pages, by block rules in two passes."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent short words of English, German, French and Spanish; running text is full of them.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which who will with you
    als auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht
    oder sich sie sind so über um und von vor war wie zu zum zur
    au aux avec ce cette dans de du elle en est et il ils la le les leur mais ne nous on ou où par pas plus pour que
    qui sa se ses son sont sur un une vous
    al como con del el era es esta este fue la las lo los más muy no para pero por que se sin su sus también una y ya
""".split())

#: A block of fewer characters says too little to be judged by its words.
SHORT = 80
#: Share of stop words from which a block reads as running text.
STOP_DENSITY = 0.2
#: Share of a block's characters in links above which it is a list of links.
LINK_DENSITY = 0.4

#: Elements without text of their own, and those whose text is never part of an article.
SILENT = frozenset("script style template noscript iframe object svg math head title select textarea button audio video canvas map".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Elements that begin a new block, and those that hold an article.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
ARTICLES = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that name parts of a page around the article. Those of the
#: first group may also name a page's outer frame, so an article inside begins anew.
FRAME_WORDS = frozenset("""banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu menubar nav navbar
    navigation search sidebar toolbar topbar""".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement adverts alert comment comments consent cookie cookies disqus gdpr login modal
    newsletter notice notification outbrain paywall popup promo promoted promotion recommended related reply replies share sharing signup
    social sponsor sponsored subscribe subscription taboola widget""".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>?""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A run of text between block elements."""

    region: int  # number of the innermost article element, 0 outside
    furniture: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""  # the parts, once all are known
    label: bool | None = None


def _named_furniture(attributes: str) -> tuple[bool, bool]:
    """Whether an element's names tell that it frames the article, or stands beside it."""
    frame = other = False
    for _, value in _NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            if not name.lower().startswith(("has-", "with-", "no-", "is-")):
                words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
                frame, other = frame or bool(words & FRAME_WORDS), other or bool(words & OTHER_WORDS)
    return frame, other


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with where they stand; unclosed and crossed tags are fine."""
    stack: list[tuple[str, bool, bool, bool, int]] = []  # tag, silent, in a frame, beside the article, region
    found: list[Block] = []
    regions = links = at = 0
    current: Block | None = None

    def text(raw: str) -> None:
        nonlocal current
        if not raw or (stack and stack[-1][1]):
            return
        if current is None:
            if raw.isspace():
                return
            _, _, frame, beside, region = stack[-1] if stack else ("", False, False, False, 0)
            current = Block(region, frame or beside)
            found.append(current)
        plain = html.unescape(raw) if "&" in raw else raw
        current.parts.append(plain)
        if links:
            current.linked += len(plain)

    while True:
        match = _TOKEN.search(page, at)
        text(page[at:match.start() if match else len(page)])
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in BLOCKS:
            current, links = None, 0
        elif tag == "br":
            text(" ")
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag in ("script", "style", "textarea", "title"):
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)  # their content isn't markup
            at = end.end() if end else len(page)
        elif (tag in BLOCKS or tag in SILENT) and tag not in VOID and tag != "p" and not (attributes.endswith("/") and tag in SILENT):
            if tag == "body":
                stack.clear()  # also closes an open head
            _, silent, frame, beside, region = stack[-1] if stack else ("", False, False, False, 0)
            named_frame, named_beside = _named_furniture(attributes) if tag not in ("html", "body") and "=" in attributes else (False, False)
            if tag in ARTICLES:
                regions += 1
                frame, region, named_frame = False, regions, False
            stack.append((tag, silent or tag in SILENT or bool(_HIDDEN.search(attributes)), frame or named_frame or tag in FURNITURE or (
                tag == "header" and not region), beside or named_beside, region))
    for block in found:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in found if b.text]


def judge(blocks: list[Block]) -> None:
    """Label blocks as main text or not, in two passes.

    The first pass decides what words and links can tell: a block mostly of links is not text, one
    with many stop words is. Long blocks with few stop words are not text outside an article element.
    All others stay open. In the second pass, each open block takes the label of the nearest decided
    ones before and after it in the same region; if these differ, that of the nearer one, or text.
    """
    for block in blocks:
        text = block.text
        if block.furniture or block.linked > LINK_DENSITY * len(text) or (text.startswith("©") and len(text) < 2 * SHORT):
            block.label = False
        elif len(text) >= SHORT:
            words = _WORD.findall(text.lower())
            if sum(map(STOP_WORDS.__contains__, words)) >= STOP_DENSITY * max(len(words), 1):
                block.label = True
            elif not block.region:
                block.label = False

    regions: dict[int, list[Block]] = {}
    for block in blocks:
        if not block.furniture:
            regions.setdefault(block.region, []).append(block)
    for members in regions.values():
        decided = [i for i, b in enumerate(members) if b.label is not None]
        after = 0
        for i, block in enumerate(members):
            if block.label is not None:
                continue
            while after < len(decided) and decided[after] < i:
                after += 1
            near = [(abs(j - i), not members[j].label) for j in decided[max(after - 1, 0):after + 1]]
            block.label = not min(near)[1] if near else True


def main_text(page: str | None) -> str:
    """The blocks of a page's article, joined by empty lines."""
    blocks = blocks_of(page or "")
    judge(blocks)
    # Where article elements hold text, text elsewhere on the page stands beside the article.
    inside = any(b.region and b.label for b in blocks)
    return "\n\n".join(b.text for b in blocks if b.label and (b.region or not inside))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the markup, with ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out; blocks keep their whole text, with character references decoded and white space as one
    space. A null or empty page has an empty text. Every row is judged on its own, repeated ones
    too. Given columns named ``text`` or ``n_chars`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    given = pages.select(*kept, F.col(html_col).cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*batch.schema.names, "n_chars"])

    return given.mapInArrow(extract, T.StructType([*given.schema, T.StructField("n_chars", T.LongType())]))
