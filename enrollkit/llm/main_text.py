"""The main text of HTML pages by line-block distribution.

Markup is stripped so that every block element becomes a line; elements that never
hold an article leave a gap. Text lengths outside links are summed over windows of
lines. Where the sum surges the text begins, where it dives to nothing it ends, and
what lies between is kept, short paragraphs included. The sums find the text on every
page; article and main elements only settle which side of an edge a line is on, and
which of several texts is the page's own.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: Characters outside links that a window needs for a surge.
SURGE = 80
#: An article element with this part of the largest block's characters is no teaser of another text.
TEASER = 0.25

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and names in class, id or role, that hold no article text.
OUTSIDE = frozenset("aside button dialog footer form head menu nav select".split())
NAMES = re.compile(r"""(?ix)(?<![\w-]) (?: ads? | advert\w* | (?:ads?|advert\w*)[-_][\w-]+ | (?:site|page)[-_]?(?:header|footer) | header | footer
    | (?:side|nav|menu)[-_]?bar | sidebar[\w-]* | nav | navigation | menu | breadcrumbs? | banner | contentinfo | complementary | search
    | notices?(?:[-_](?:ba(?:r|nner)|box|text|message))? | (?:cookie|consent|comments?|reader-comments|related|newsletter|promo|sponsored|share|social|popup|modal|subscribe|disqus)(?:[-_][\w-]+)? ) (?![\w-])""")
LABELS = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")


def _no_article(tag: str, attributes: str, inside: int) -> bool:
    if tag in OUTSIDE or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    return bool(HIDDEN.search(attributes)) or any(NAMES.search(m[1].strip("\"'")) for m in LABELS.finditer(attributes))


def lines(page: str) -> tuple[list[str], list[int], list[int]]:
    """Lines of text, their characters outside links, and the number of the outermost article or main element that holds them, or 0."""
    text, weight, marked = [[]], [0], [0]
    skip, depth, inside, link, at, elements, filled = "", 0, 0, 0, 0, 0, False

    def line() -> None:
        nonlocal filled
        text.append([])
        weight.append(0)
        marked.append(elements if inside else 0)
        filled = False

    def add(raw: str) -> None:
        nonlocal filled
        text[-1].append(raw)
        size = len(raw.strip())
        weight[-1] += 0 if link else size
        filled = filled or size > 0

    for m in TOKEN.finditer(page):
        if not skip and m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag, closing = (m[3] or "").lower(), bool(m[2])
        if not tag:
            continue
        if skip:
            if skip == "p" and tag in BLOCKS:  # a paragraph ends with the next block
                skip = ""
            elif tag == skip and not m[4].endswith("/"):
                depth += -1 if closing else 1
                if not depth:
                    skip = ""
                continue
            if skip:
                continue
        if tag == "br":
            add(" ")
        elif tag == "a":
            link = int(not closing)
        if not closing and tag not in VOID and _no_article(tag, m[4], inside):
            skip, depth = tag, 1
            if tag in BLOCKS:
                for _ in range(WINDOW):
                    line()
        elif tag in BLOCKS:
            if tag in ("article", "main"):
                elements += not closing and not inside
                inside = max(0, inside + (-1 if closing else 1))
            if filled or marked[-1] != (elements if inside else 0):
                line()
    if not skip and at < len(page):
        add(page[at:])
    return [" ".join(html.unescape("".join(t)).split()) for t in text], weight, marked


def blocks(size: np.ndarray, surge: int) -> list[tuple[int, int]]:
    """The stretches of lines from a surge of the window sums to the next dive."""
    total = np.convolve(np.r_[size, 0], np.ones(WINDOW, int))[WINDOW - 1:-1]  # of each line and those after it
    out, start = [], None
    for i, t in enumerate(total.tolist() + [0]):
        if start is None and t >= surge and size[i]:
            start = i
        elif start is not None and not t:
            out.append((start, i))
            start = None
    return out


def main_text(page: str | None) -> str:
    """The blocks of the article, joined by line feeds; '' if there is none.

    Inside an article or main element any text outside links is a surge, and fewer than
    WINDOW lines of links between a block and the element's edge belong to the block.
    Elsewhere a surge needs SURGE characters; a page without any takes its largest sum.
    """
    text, weight, marked = lines(page or "")
    filled = np.array([bool(t) for t in text])
    size, element = np.array(weight) * filled, np.array(marked)
    found = []  # (element, lines) of each block
    for k in range(element.max() + 1):
        own = np.flatnonzero(element == k) if not k else np.flatnonzero((element == k) & filled)
        near = WINDOW if k else 0
        found += [(k, own[a if a >= near else 0:b if len(own) - b >= near else None]) for a, b in blocks(size[own], 1 if k else SURGE)]
    if not found:
        found = [(0, np.arange(a, b)) for a, b in blocks(size, max(1, int(np.convolve(size, np.ones(WINDOW, int)).max())))]
    held = np.zeros(element.max() + 1, int)
    for k, own in found:
        held[k] = held[k] + size[own].sum() if k else max(held[0], size[own].sum())
    inner = held[1:].max(initial=0)
    # If the elements hold less than a block outside them, they don't tell where the text is.
    least = TEASER * held[0] if held[0] > inner else 1
    kept = [own for k, own in found if (held[k] >= least if k else held[0] > inner)]
    return "\n".join(text[i] for i in np.sort(np.concatenate(kept)) if text[i]) if kept else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Character references are decoded and white space within a block becomes one
    space. A page without article text, or null, gives '' and 0. n_chars counts code
    points.
    """

    def run(batches):
        for batch in batches:
            text = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
