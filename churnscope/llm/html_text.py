"""Main text of web pages by two passes of block rules.

The first pass judges each block by its length, its share of linked characters
and its share of stop words. Blocks that these can't decide take the label of
the nearest decided block around them in the second pass. Stop words count only
on pages in a language whose stop words are known.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import load_table

LONG_CHARS, SHORT_CHARS = 200, 70
MAX_LINK_DENSITY, MIN_STOP_DENSITY = 0.33, 0.25
#: A page with a smaller share of stop words is in another language.
MIN_PAGE_STOP_DENSITY = 0.1

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can do for from had has have he her his if in into is it its more no not of on or she so that the their
    they this to was we were what when which who will with you aber als am auch auf aus bei das dass dem den der des die ein eine einen einer es
    für hat ich im ist mit nach nicht noch nur oder sein sich sie sind so um und von vor war wie wird zu zum zur au aux avec ce ces cette dans de du
    elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sont sur un une vous al como con del el ella
    era es esta este ha hay lo los las más me mi muy no o para pero por se si sin su sus también todo unas uno y ya""".split()
)
#: Elements whose content is never text of the page.
RAW_ELEMENTS = "script|style|noscript|template|textarea|select|button|title|svg|math|iframe|object|canvas"
#: Elements, and words in class, id and role, that hold what surrounds an article.
SURROUNDINGS = frozenset("nav aside footer header form menu dialog".split())
SURROUNDING_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disclaimer disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notification pager pagination popup
    promo promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
#: Words that go with these in a name without changing what it says, as in site-footer and comment-list.
NEUTRAL_NAMES = frozenset(
    """area article articles bar block body bottom box button buttons column container content desktop fixed form global group header heading icons
    inner item items layout left link links list main mobile module outer page panel post posts primary region right row secondary section site
    slot small sticky text title top unit user users wrap wrapper""".split()
)
CONTENT_ELEMENTS = frozenset("article main".split())
CONTAINERS = SURROUNDINGS | CONTENT_ELEMENTS | frozenset("div section ul ol dl table figure blockquote body fieldset details".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption summary html head option legend".split())

#: In SVG and MathML, ``/>`` closes an element; HTML elements stay open.
_CLOSED = r"<(?:svg|math)\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
_REMOVED = re.compile(rf"<!--.*?(?:-->|\Z)|{_CLOSED}|<({RAW_ELEMENTS})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>|([^<]+|<)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names like no-sidebar and has-comments tell how a page is laid out, not what an element holds.
_LAYOUT = re.compile(r"(?:^|(?<=\s))(?:no|has|with|without)[-_]\S*")
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def _surrounds(tag: str, attributes: str, in_content: bool) -> bool:
    """Whether an element holds menus, notices, comments and the like; an article may have a header of its own.

    The names of a body, main or article element don't count.
    """
    if tag in SURROUNDINGS and not (tag == "header" and in_content):
        return True
    if not attributes:
        return False
    if tag == "body" or tag in CONTENT_ELEMENTS:
        return bool(_HIDDEN.search(attributes))
    names = (name for found in _NAMES.findall(attributes) for name in _LAYOUT.sub("", _CAPITAL.sub("-", "".join(found)).lower()).split())
    return any(map(_surrounding_name, names)) or bool(_HIDDEN.search(attributes))


@lru_cache(10_000)
def _surrounding_name(name: str) -> bool:
    """Whether a whole name says so: related-posts does, related-work doesn't."""
    words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
    return not words.isdisjoint(SURROUNDING_NAMES) and words <= SURROUNDING_NAMES | NEUTRAL_NAMES


def blocks(html: str) -> list[tuple[str, int, bool, bool, bool]]:
    """(text, linked characters, surrounding, in content, heading) of each block of a page, in order."""
    out: list[tuple[str, int, bool, bool, bool]] = []
    # Open containers, each with whether it or one around it surrounds an article, or holds one.
    open_: list[tuple[str, bool, bool]] = [("", False, False)]
    depth: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, heading, aside = 0, False, False, False

    def close() -> None:
        nonlocal linked, heading, aside
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((text, linked, open_[-1][1] or aside, open_[-1][2], heading))
        parts.clear()
        linked, heading, aside = 0, False, False

    for end, name, attributes, text in _TOKEN.findall(_REMOVED.sub("", html)):
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
            continue
        tag = name.lower()
        if tag == "a":
            in_link = not end
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            heading = not end and tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            if tag in CONTAINERS and not end:
                _, around, content = open_[-1]
                open_.append((tag, around or _surrounds(tag, attributes, content), content or tag in CONTENT_ELEMENTS))
                depth[tag] += 1
            elif tag in CONTAINERS and depth[tag]:
                closed = ""
                while closed != tag:
                    closed = open_.pop()[0]
                    depth[closed] -= 1
            elif not end:
                aside = _surrounds(tag, attributes, open_[-1][2])
    close()
    return out


def stop_density(text: str) -> float:
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def known_language(found: list[tuple[str, int, bool, bool, bool]]) -> bool:
    """Whether the longer blocks of a page have stop words as texts in a known language do."""
    texts = [b[0] for b in found if len(b[0]) >= SHORT_CHARS and not b[2] and b[1] <= MAX_LINK_DENSITY * len(b[0])]
    return stop_density(" ".join(texts)) >= MIN_PAGE_STOP_DENSITY and any(stop_density(t) >= MIN_STOP_DENSITY for t in texts)


def first_label(text: str, linked: int, surrounding: bool, in_content: bool, heading: bool, known: bool = True) -> bool | None:
    """True for main text, False for the rest, None where a block can't tell by itself; stop words count if ``known``."""
    if surrounding or linked > MAX_LINK_DENSITY * len(text):
        return False
    if heading or len(text) < SHORT_CHARS:
        return False if text.startswith("©") and not in_content else None
    if not known or stop_density(text) >= MIN_STOP_DENSITY:
        return True if len(text) >= LONG_CHARS or in_content else None
    return None if in_content else False


def main_text(html: str | None) -> str:
    """Text of the article in ``html``, its blocks joined by an empty line; null, empty and text-free pages give an empty text.

    In an article or main element only blocks of that element count as
    neighbours, and blocks stay if none of these is decided.
    """
    found = blocks(html or "")
    if any(b[3] and not b[2] for b in found):
        found = [b for b in found if b[3]]
    known = known_language(found)
    labels = [first_label(*b, known) for b in found]
    decided = [i for i, label in enumerate(labels) if label is not None and not found[i][2]]
    keep, after = [], 0
    for i, (block, label) in enumerate(zip(found, labels, strict=True)):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            # Of two at the same distance a heading takes the block that it heads, any other the one before.
            order = (after, after - 1) if block[4] else (after - 1, after)
            near = [decided[k] for k in order if 0 <= k < len(decided)]
            label = labels[min(near, key=lambda k: abs(k - i))] if near else True
        if label:
            keep.append(block[0])
    return "\n\n".join(keep)


def extracted(html: Column) -> Column:
    """A column with the main text of the pages in ``html``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text).astype(object)

    return extract(html)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = load_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
