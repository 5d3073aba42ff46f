"""Main text of web pages, by rules over their blocks in two passes.

The first pass judges each block by where it stands, its length, its share of link text and, in
languages whose stop words are known, its share of these. Blocks too short to judge are left open; the
second pass gives them the label of the nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
le la les de des du et en un une que est pour qui dans il par sur pas plus au ce ne se son avec sont
el los las del y que en un una por con para es se no su al lo como más o pero sus
il di che e la un per non una sono con si da come lo più ma
de o que e do da em um para com não uma os no se na por mais as
de het een en van ik te dat die in hij zijn niet op aan met als voor er
""".split())

#: Elements whose content is never article text, and elements whose raw content is skipped unread.
BOILERPLATE = frozenset("nav footer aside button dialog menu fieldset".split())
RAW = "script|style|title|noscript|template|textarea|select|svg|iframe|object|math"
#: Elements that hold the article where a page marks it.
ARTICLE = frozenset("article main".split())
#: Elements that end the block before them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
#: Blocks that hold no others, so their end tags may be missing, and elements without content.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr hr".split())
#: Words in an element's class, id or role that mark it as something other than the article. On a
#: container they are a hint only, like a form: either may also wrap the whole page.
HINTS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies copyright disqus footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice
pagination pager paywall popup promo promoted related replies reply respond search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget""".split())

LONG, MANY_LINKS, FEW_STOP_WORDS = 70, 0.4, 0.1
#: Characters of scripts that need about a third as many for the same text (Chinese, Japanese, Korean), and letters beyond Latin.
DENSE = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")
OTHER_SCRIPT = re.compile("(?=[^\\W\\d_])[^\0-\u024f\u1e00-\u1eff]")
#: Blocks that list things, often without a stop word.
ITEMS = frozenset("li dt dd td th".split())

# Only a quote right after "=" opens a value, which may hold < and >; one that nothing closes is a plain character.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?+)*+"""
# A tag that another one interrupts matches without its ">", so that no part of a page is scanned again and again.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<(?P<raw>{RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^<>]*+>"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?P<closed>>?+)",
    re.S | re.I)
_CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*+\Z")
_ATTRIBUTE = re.compile(r"""(?<![^\s/"'])([^\s=/"']++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


@dataclass
class Block:
    """One block of a page: its text, the characters that are link text, and where it stands.

    ``wrappers`` numbers the hinted containers and forms around it; the first ``around`` of them are
    also around its article.
    """

    text: str
    linked: int
    outside: bool
    article: int
    leaf: str
    wrappers: tuple[int, ...] = ()
    around: int = 0
    good: bool | None = None

    @property
    def long(self) -> bool:
        return len(self.text) >= LONG or len(self.text) + 2 * len(DENSE.findall(self.text)) >= LONG


def _hinted(attributes: str) -> bool:
    names = " ".join("".join(value) for name, *value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")).lower()
    return not HINTS.isdisjoint(re.split(r"[^a-z]+", names))


def blocks(html: str) -> list[Block]:
    """Non-empty blocks of a page in order. Missing end tags and a cut-off end are tolerated."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    # open containers: tag, outside the article, number of the article, wrappers, how many of them are around the article
    stack: list[tuple[str, bool, int, tuple[int, ...], int]] = [("", False, 0, (), 0)]
    standing: Counter[str] = Counter()
    articles = wrapped = links = at = 0
    leaf, leaf_out, button = "", False, False

    def flush() -> None:
        text = " ".join(unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = len(" ".join(unescape("".join(t for t, a in parts if a)).split()))
            _, outside, article, wrappers, around = stack[-1]
            found.append(Block(text, linked, outside or leaf_out, article, leaf, wrappers, around))
        parts.clear()

    for token in _TOKEN.finditer(html):
        if token["closed"] == "" and token.end() < len(html):
            continue  # interrupted, so it is text
        if token.start() > at and not button:
            parts.append((html[at : token.start()], links > 0))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            links = 0 if token["end"] else 1
        elif tag == "br":
            parts.append((" ", False))
        elif tag == "button":  # but for a heading that folds its section
            button = not token["end"] and leaf[:1] != "h"
        elif tag in BLOCKS:
            flush()
            links = 0
            button = button and tag == "div"
            leaf, leaf_out = "", False
            if tag in LEAVES:
                if not token["end"]:
                    leaf, leaf_out = tag, _hinted(token["attributes"])
            elif token["end"]:
                while standing[tag]:  # also closes what was left open inside it
                    closed = stack.pop()[0]
                    standing[closed] -= 1
                    if closed == tag:
                        break
            else:
                _, outside, article, wrappers, around = stack[-1]
                starts = tag in ARTICLE and not outside
                if not starts and tag not in ("html", "body"):
                    outside = outside or tag in BOILERPLATE or (tag == "header" and not article)
                if tag == "form" or ((wrappers or not starts) and tag not in ("html", "body") and _hinted(token["attributes"])):
                    wrapped += 1
                    wrappers += (wrapped,)
                if starts:
                    articles += 1
                    article, around = articles, len(wrappers)
                stack.append((tag, outside, article, wrappers, around))
                standing[tag] += 1
    if not button:
        parts.append((_CUT_TAG.sub("", html[at:]), links > 0))
    flush()
    return found


def _place(page: list[Block]) -> bool:
    """Decide which wrappers put their blocks outside the article; tell whether the page marks its article.

    A wrapper that holds most of the page's long text is the page's frame. If no article is left
    then, those in the fewest other wrappers count, beside the text that no wrapper holds.
    """
    sizes: Counter[int] = Counter()
    for b in page:
        if b.long and not b.outside and b.linked <= MANY_LINKS * len(b.text):
            sizes.update(dict.fromkeys((0, *b.wrappers), len(b.text)))
    closed = lambda wrappers: sum(2 * sizes[w] <= sizes[0] for w in wrappers)
    marked = any(b.article and not b.outside and not closed(b.wrappers) for b in page)
    inner = [closed(b.wrappers[: b.around]) for b in page if b.article and not b.outside and not closed(b.wrappers[b.around :])]
    for b in page:
        restarts = not marked and b.article and closed(b.wrappers[: b.around]) == min(inner, default=-1)
        b.outside = b.outside or closed(b.wrappers[b.around :] if restarts else b.wrappers) > 0
    return marked


def _stop_words(block: Block) -> tuple[int, int]:
    """Stop words and words of a block."""
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)


def judge(page: list[Block]) -> None:
    """Set the label of every block. Where a page marks its article, only blocks in it can be good, and links don't count against them.

    Stop words only tell something about a block in Latin letters on a page whose language has them in the list.
    """
    marked = _place(page)
    for b in page:
        if b.outside or (marked and not b.article) or (not b.article and b.linked > MANY_LINKS * len(b.text)):
            b.good = False
        elif b.long and b.article:
            b.good = True
    counts = {id(b): _stop_words(b) for b in page if b.good is None and b.long}
    known, words = (sum(x) for x in zip((0, 0), *counts.values()))
    for b in page:
        if id(b) in counts:
            found, size = counts[id(b)]
            foreign = known < FEW_STOP_WORDS * words or 2 * len(OTHER_SCRIPT.findall(b.text)) > len(b.text.replace(" ", ""))
            # a list of names is no text, but may belong to one
            b.good = foreign or found >= FEW_STOP_WORDS * size or (None if b.leaf in ITEMS else False)
    # a neighbour that was ruled out by its place says nothing about an open block
    decided = [(i, b) for i, b in enumerate(page) if b.good is not None and not b.outside]
    before: tuple[int, Block] | None = None
    ahead = iter([*decided, None])
    after = next(ahead)
    for i, b in enumerate(page):
        while after and after[0] < i:
            before, after = after, next(ahead)
        if b.good is None:
            near = [(abs(n[0] - i) - 0.5 * (b.leaf[:1] == "h" and n is after), n[1].good) for n in (before, after)
                    if n and n[1].article == b.article]
            b.good = min(near)[1] if near else True


def main_text(html: str | None) -> str:
    """Text of a page's good blocks, one line each, with white space inside a block turned into one space."""
    page = blocks(html or "")
    judge(page)
    return "\n".join(b.text for b in page if b.good)


def extract_text(df: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the column of raw HTML by the page's main text; it is empty if a page has none.

    All other columns and every row stay, except that a column already named ``text_col`` is replaced.
    A null page is empty. Pages are read whole, each on its own; nothing is shuffled.
    """
    kept = [c for c in df.columns if c not in (html_col, text_col)]
    rows = df.select(*kept, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, text_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}{', ' if kept else ''}`{text_col}` string")
