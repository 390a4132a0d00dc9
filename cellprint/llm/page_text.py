"""Main text of web pages.

Parser events are read as a stream and cut into lines, one per block of text.
Each line has a text-to-tag ratio; the ratios are smoothed with a Gaussian over
neighbouring lines and split at a threshold into content and the rest. The
innermost element that holds nearly all content lines shows where the article
is. Headline and introduction often stand beside that element, so it is widened
to the article around it, and the lines in there are the page's text. Elements
that never hold article text (navigation, scripts, and blocks whose class or id
says advert, comments, sidebar and the like) are left out while reading. Forms and
widgets are left out too, unless most of the content stands in them: some sites
put a whole page into a form.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select option textarea "
    "iframe object svg canvas menu dialog audio video".split())
#: Classes and ids of blocks that frame a whole page. Names count whole: an
#: "entry-header" holds the headline, and "has-sidebar" may stand on the article.
FRAME_NAMES = frozenset(
    "footer header masthead menu nav navbar navigation sidebar toolbar bottom-nav footer-nav footer-widgets "
    "global-footer global-header global-nav left-sidebar main-menu main-nav main-navigation mobile-menu mobile-nav "
    "nav-bar nav-menu page-footer primary-menu primary-nav right-sidebar sidebar-left sidebar-right side-bar side-nav "
    "site-footer site-header site-menu site-nav site-navigation top-bar top-menu top-nav".split())
#: Classes and ids of all blocks without article text.
SKIPPED_NAMES = FRAME_NAMES | frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus modal newsletter notice popup promo related reply replies share sharing social "
    "sponsor sponsored subscribe widget ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle "
    "banner-ad comment-form comment-list comment-respond comment-section comments-area comments-list comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice disqus-thread google-ad nav-links newsletter-signup "
    "article-comments fb-comments page-comments reader-comments user-comments post-comments post-navigation related-articles related-links related-posts share-bar share-buttons share-links "
    "social-icons social-links social-media social-share sponsored-content widget-area".split())
#: Elements, roles and names among them that may hold the article after all.
DOUBTFUL = frozenset("form widget widget-area notice banner modal popup".split())
FRAMES = frozenset("nav header footer aside".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search".split())
SKIPPED_ROLES = FRAME_ROLES | frozenset("form menu dialog alert".split())
#: Elements that may hold an article, and so may be told apart from each other.
HOLDERS = frozenset("html body main article section div td table center".split())
#: Elements that start a new line of text.
BLOCKS = HOLDERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre br hr tr th thead tbody tfoot caption figure figcaption "
    "header footer nav aside form fieldset address details summary".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open paragraph.
ENDS_P = BLOCKS - {"br", "td", "th", "tr", "thead", "tbody", "tfoot", "caption"}

#: Width of the smoothing in lines, and share of the content an article holds.
SIGMA = 1.0
ARTICLE_SHARE = 0.9


class LineReader(HTMLParser):
    """Collects lines: text, tags seen in them, the innermost element around
    them, and how many characters are links. Headlines that are links count as
    text. Elements that matter are numbered as they open, each with its parent's
    number, so that a line costs the same however deep it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]
        self.n_open: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False
        self.holders, self.parents = [""], [0]  # tag and parent of each numbered element
        self.framed: set[int] = set()  # elements right around navigation, footers and the like
        self.doubtful: set[int] = set()

    def end_line(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append((line, self.tags, self.open[-1][2], self.linked))
                self.tags = 0
            self.text, self.linked = [], 0

    def close_last(self) -> None:
        self.n_open[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        if tag in ENDS_P and self.open[-1][0] == "p":
            self.close_last()
        _, skipped, element = self.open[-1]
        doubtful = False
        if not skipped:
            kinds = SKIPPED & {tag}
            if tag == "label" and self.n_open["form"] or tag == "header" and not (self.n_open["article"] or self.n_open["main"]):
                kinds = {tag}
            frame = bool(kinds) and tag in FRAMES
            if attrs and not kinds and tag not in ("html", "body", "main", "article"):
                named = dict(attrs)
                names = f"{named.get('class') or ''} {named.get('id') or ''}".lower().replace("_", "-").split()
                # Numbered names such as "ad-3" count without their number.
                names = {n.rstrip("-0123456789") for n in names} - {tag if tag == "header" else ""}
                role = named.get("role")
                kinds = SKIPPED_NAMES & names | SKIPPED_ROLES & {role}
                frame = not FRAME_NAMES.isdisjoint(names) or role in FRAME_ROLES
            if frame:
                self.framed.add(element)
            doubtful = bool(kinds) and kinds <= DOUBTFUL
            skipped = bool(kinds) and not doubtful
        if tag in HOLDERS or doubtful:
            self.parents.append(element)
            element = len(self.holders)
            self.holders.append(tag)
            if doubtful:
                self.doubtful.add(element)
        if tag in BLOCKS or skipped or doubtful:
            self.open.append((tag, skipped, element))
            self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.in_link = False
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self.close_last()
                break
            if self.open[at][0] in HOLDERS and tag not in HOLDERS:
                break  # a stray end tag closes nothing outside its element

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if self.in_link and self.open[-1][0] not in ("h1", "h2"):
                self.linked += len(data.strip())

    def held(self, values: Iterable[float]) -> list[float]:
        """Per element, the sum of the values of all lines in it."""
        sums = [0.0] * len(self.parents)
        for (_, _, element, _), value in zip(self.lines, values):
            sums[element] += value
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def within(self, marked: set[int]) -> list[bool]:
        """Whether each element is marked or stands in one that is."""
        found = [0 in marked]
        for element in range(1, len(self.parents)):
            found.append(element in marked or found[self.parents[element]])
        return found


def content(lines: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Length of each line that belongs to the content by its text-to-tag ratio
    and that of its neighbours; 0 for the others."""
    length = np.array([len(t) for t, *_ in lines], float)
    ratio = length / np.array([max(1, tags) for _, tags, *_ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach**2 / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), "valid")
    return np.where(smooth >= min(smooth.mean(), smooth.max() / 2), length, 0)


def leave_doubtful(reader: LineReader) -> None:
    """Drop the lines of doubtful elements that hold no more than half of the content."""
    weights = content(reader.lines)
    held = reader.held(weights)
    left = reader.within({e for e in reader.doubtful if 2 * held[e] <= weights.sum()})
    reader.lines = [line for line in reader.lines if not left[line[2]]]


def whole_article(reader: LineReader, inner: int) -> int:
    """The article that an element belongs to: the nearest article element, else
    the main element. Pages without either are widened outwards up to the frame
    of the page, and not by lists of links."""
    around = [inner]
    while around[-1]:
        around.append(reader.parents[around[-1]])
    for kind in ("article", "main"):
        if named := [e for e in around if reader.holders[e] == kind]:
            return named[0]
    framed = set(reader.framed)
    for element in sorted(reader.framed, reverse=True):
        while element and (element := reader.parents[element]) not in framed:
            framed.add(element)
    text, linked = reader.held(len(t) for t, *_ in reader.lines), reader.held(links for *_, links in reader.lines)
    article = inner
    for parent in around[1:]:
        if parent in framed or 2 * (linked[parent] - linked[article]) > text[parent] - text[article]:
            break
        article = parent
    return article


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty for null or text-less pages."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    if reader.doubtful and reader.lines:
        leave_doubtful(reader)
    if not reader.lines:
        return ""
    weights = content(reader.lines)
    held = reader.held(weights)
    # Elements are numbered as they open, so the last that qualifies is the innermost.
    inner = max(e for e, weight in enumerate(held) if weight >= ARTICLE_SHARE * weights.sum())
    inside = reader.within({whole_article(reader, inner)})
    return " ".join(line for line, _, element, _ in reader.lines if inside[element])


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """All columns of the pages but the markup, with the main text added.

    Null and text-less pages give an empty text; a page without closing tags is
    read as far as it goes. Long and deeply nested pages are read whole, in time
    that grows with their length. A column already named ``into`` is replaced.
    """
    kept = pages.drop(*({into} - {html}))
    at = kept.columns.index(html)
    names = [c for c in kept.columns if c != html]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                texts = pa.array([main_text(x.as_py()) for x in part.column(at)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(c for i, c in enumerate(part.columns) if i != at), texts], [*names, into])

    return kept.mapInArrow(of_batches, kept.select(*names, F.lit("").alias(into)).schema)
