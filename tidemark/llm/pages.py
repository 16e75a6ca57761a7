"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  Blocks inside menus,
headers, footers, sidebars, notices, adverts, forms and reader comments go.
The first pass labels the others by link density, length and the share of
function words; a short block, or one without many function words, stays
undecided and takes the label of the nearest decided block in the second
pass.  Blocks of an ``article`` or ``main`` element only ask their neighbours
there, and count as text where none is decided.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and are as at be because been but by can could do for from had has have he her his how i if
in into is it its just like more no not of on one only or other our out she so some than that the their them then there
these they this to up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis das dass dem den der des die doch du durch ein eine einem einen einer er es für
hat ich ihr im in ist ja kann mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wenn wie wir
zu zum zur
au aux avec ce ces cette comme dans de des du elle en est et être eux il ils je la le les leur lui mais me même mes moi
ne nos notre nous on ont ou où par pas plus pour qu que qui sa se ses si son sont sur ta te tu un une vos votre vous
al algo como con cual cuando de del desde donde el ella ellos en entre era es esta este están fue ha hay la las lo los
más me mi muy no nos o para pero por porque que se ser si sin sobre son su sus también te tiene un una uno y ya
""".split())

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary
table tbody td tfoot th thead tr ul""".split())
CONTAINERS = frozenset("article aside dialog div fieldset footer form header main menu nav ol section table ul".split())
AROUND = frozenset("aside dialog footer form header menu nav".split())
# Words of a class, id or role that mark a part of the page as not its text.
HINTS = re.compile(r"""(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead
    |menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*
    |subscribe|toolbar|widget)(?![a-z])""", re.I | re.X)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INSIDE = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""  # the rest of a tag
RAW = "script|style|noscript|template|title|iframe|textarea"
# Scripts and the like run to the end of the page if never closed.  A graphic or
# control without an end of its own ends at the next block-level tag.
PARTS = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>{RAW})\b.*?(?:</(?P=raw)\s*>|\Z)
    |<svg\b{INSIDE}(?<=/)>
    |<(?P<part>svg|select|button|object)\b{INSIDE}>(?:
        (?:(?!</?(?P=part)\b).|<(?P=part)\b{INSIDE}(?:(?<=/)>|>(?:(?!</?(?P=part)\b).)*+</(?P=part)\s*>))*+</(?P=part)\s*>
        |(?:(?!<!--|</?(?:{RAW}|svg|select|button|object|{"|".join(sorted(BLOCKS - {"option", "optgroup"}))})\b).)*+)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{INSIDE})>
    |<[/!?a-z][^>]*(?:>|\Z)""", re.I | re.S | re.X)
LONG, SHORT, LINKED, FUNCTION_WORDS = 200, 70, 0.5, 0.25
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?。！？…][\"'»”)]*$")


def blocks(html: str):
    """Yield (text, characters in links, main element or 0, is around) for each block."""
    open_parts: list[tuple[str, bool, int]] = []  # tag, lies around the text, number of its main element
    text: list[str] = []
    linked = links = mains = at = 0
    around, main, marked = False, 0, False  # marked: the block itself is named as none of the text

    def block():
        line = " ".join(unescape("".join(text)).split())
        return [(line, linked, main, around or marked)] if line else []

    def hinted(attributes: str | None) -> bool:
        """Whether names mark a part as none of the text; a header inside the
        main element belongs to it."""
        hints = (h[1].lower() for a in ATTRIBUTES.findall(attributes or "") for h in HINTS.finditer(a))
        return any(not (main and h in ("header", "masthead")) for h in hints)

    def add(piece: str):
        nonlocal linked
        text.append(piece)
        linked += len(piece) if links else 0

    for m in PARTS.finditer(html):
        if m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        closing, tag = m["closing"], (m["tag"] or "").lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            yield from block()
            text, linked = [], 0
            marked = tag not in CONTAINERS and not closing and hinted(m["attributes"])
            if tag in CONTAINERS:
                if not closing:
                    is_main = tag in ("article", "main")
                    mains += is_main
                    inside = main or (mains if is_main else 0)
                    hint = not is_main and hinted(m["attributes"])
                    outside = around or hint or (tag in AROUND and not (tag == "header" and inside))
                    if is_main and mains == 1 and not any(p[0] in AROUND for p in open_parts):
                        outside = False  # a layout that is named after its sidebar still holds the text
                    open_parts.append((tag, outside, inside))
                elif any(tag == p[0] for p in open_parts):
                    while open_parts.pop()[0] != tag:
                        pass
                around, main = open_parts[-1][1:] if open_parts else (False, 0)
    add(html[at:])
    yield from block()


def first_label(text: str, linked: int, main: int) -> bool | None:
    """True for text, False for the rest, None where the block alone can't tell."""
    if linked > LINKED * len(text):
        return False
    if len(text) < SHORT:
        return None
    words = WORD.findall(text.lower())
    dense = sum(w in STOP_WORDS for w in words) >= FUNCTION_WORDS * len(words)
    if dense:
        return True
    return None if main or len(text) < LONG else False


def main_text(html: str | None) -> str:
    """The page's text blocks in order, with an empty line between them."""
    found = [b for b in blocks(html or "") if not b[3]]
    labels = [first_label(*b[:3]) for b in found]
    if True not in labels:  # a language without known function words: sentences tell text from the rest
        labels = [True if len(t) >= SHORT and linked <= LINKED * len(t) and SENTENCE.search(t) else label
                  for (t, linked, _, _), label in zip(found, labels)]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, n = [], 0
    for i, (text, _, main, _) in enumerate(found):
        label = labels[i]
        if label is None:
            while n < len(decided) and decided[n] < i:
                n += 1
            near = [j for j in decided[max(n - 1, 0):n + 1] if found[j][2] == main]
            label = labels[min(near, key=lambda j: (abs(j - i), not labels[j]))] if near else bool(main) or not decided
        if label:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row for each page: page_id, url, text and its number of characters.
    A null or empty page, or one without text, gives an empty string."""
    def run(batches):
        for batch in batches:
            text = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()),
                                              pa.array([len(t) for t in text], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
