"""Main text of web pages as the contiguous region with the highest score.

A page is a sequence of words and tags.  Words score by where they stand:
the weight of a place (an element or a word of its class or id) is the log
odds that text there belongs to the article, learned from pages that mark
their article themselves.  Tags score a little below zero.  One linear scan
finds the contiguous region with the largest sum, and text in it that stands
in a place of its own outside the article, such as an advert, is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Pages that weights are learned from; longer pages are not used for it.
SAMPLE, LONGEST = 1000, 200_000
#: Score of a tag, of a word whose place says nothing, and the largest of any place.
TAG, PLAIN, MOST = -0.25, 1.0, 6.0

#: Elements whose content is not text.
_RAW = "script|style|noscript|template|textarea|select|iframe|svg|object|title"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Elements inside a line of text; all others separate blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that place the text inside them.
_PLACES = frozenset("head nav header footer aside form menu dialog button article main section div ul ol table figure details".split())
_GENERIC = frozenset("div p section span table ul ol".split())

#: Places that are known to lie outside an article, by element or by word of a class, id or role.
OUTSIDE_ELEMENTS = frozenset("head nav header footer aside form menu dialog button".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "login menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_PRIOR = 20


def _prior(place: str) -> float:
    """Weight of a place before any page is seen; words of classes begin with a full stop."""
    return -MOST if place in OUTSIDE_ELEMENTS or place[:1] == "." and place[1:] in OUTSIDE_WORDS else 0.0


def _places(name: str, attributes: str) -> tuple[str, ...]:
    """The element, unless it says nothing by itself, and every word of its class, id and role."""
    words = re.split(r"[^a-z0-9]+", " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)).lower()) if attributes else []
    own = () if name in _GENERIC else (name,)
    return (*own, *(f".{w}" for w in words if w and not w.isdigit()))


def pieces(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """Text of a page in order: each text, the places it stands in, and the number of tags since the last text.

    Tags that separate blocks leave a text of one space.
    """
    found, open_elements, tags = [], [], 0
    for token in _TOKEN.finditer(page):
        name = token["name"]
        if name is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                found.append((html.unescape(text), open_elements[-1][1] if open_elements else (), tags))
                tags = 0
            elif token["raw"]:
                tags += 1
            continue
        name, tags = name.lower(), tags + 1
        if name not in _INLINE:
            found.append((" ", (), 0))
        if name not in _PLACES and name not in _GENERIC or name in _VOID:
            continue
        if token["close"]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        elif name in _PLACES or _NAMES.search(token["attributes"]):
            around = open_elements[-1][1] if open_elements else ()
            own = _places(name, token["attributes"])
            open_elements.append((name, around + tuple(x for x in own if x not in around)))
    return found


def fit_weights(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> dict[str, float]:
    """Weights of places from a bounded sample of pages that mark their article with an element of that name."""
    usable = (
        pages.where(F.length(html_column) <= LONGEST).where(F.lower(html_column).contains("<article"))
        .select(id_column, html_column)
    )
    # Only ids are sorted, so that no partition sends more pages than are used.
    ids = usable.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE).distinct()
    rows = usable.join(F.broadcast(ids), id_column).groupBy(id_column).agg(F.min(html_column).alias("page")).select("page").collect()
    inside, outside = Counter(), Counter()
    for row in rows:
        for text, places, _ in pieces(row[0]):
            if words := len(text.split()):
                # A place known to lie outside explains its text; those around it get no blame.
                known = [x for x in places if _prior(x) < 0]
                article = "article" in places and not known
                (inside if article else outside).update(dict.fromkeys(known or places, min(words, 50)))
    total_in, total_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    weights = {}
    for place in {*inside, *outside, *OUTSIDE_ELEMENTS, *(f".{w}" for w in OUTSIDE_WORDS)}:
        # Shares of words inside, with the prior counted like so many more words.
        a, b = inside[place] / total_in * total_out, outside[place]
        share = (a + _PRIOR * (0.5 + 0.499 * _prior(place) / MOST)) / (a + b + _PRIOR)
        weights[place] = max(-MOST, min(MOST, math.log(share / (1 - share))))
    return weights


def extract(page: str | None, weights: dict[str, float]) -> str:
    """Main text of one page, with single spaces; empty if the page has none."""
    found, scores = pieces(page or ""), []
    for text, places, tags in found:
        # The place that says most against the article decides, else the one that says most for it.
        known = [weights.get(x, 0.0) for x in places]
        low, high = min(known, default=0.0), max(known, default=0.0)
        # Text outside costs little: an advert must not cut off the rest of the article.
        value = low / MOST if low < -0.5 else PLAIN + high
        scores.append((len(text.split()) * value, tags * TAG, value > 0))
    best, total, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, (words, tags, _) in enumerate(scores):
        total += tags
        if total <= 0:
            total, begin = 0.0, i
        total += words
        if total > best:
            best, region = total, (begin, i + 1)
    kept = [text for (text, _, _), (_, _, good) in zip(found[slice(*region)], scores[slice(*region)]) if good]
    return " ".join("".join(kept).split())


def main_text(page: Column | str, weights: dict[str, float]) -> Column:
    """Main text of a whole HTML page; empty for a null or empty page."""

    @F.arrow_udf(StringType())
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([extract(x.as_py(), weights) for x in pages], pa.string())

    return text(page)
