"""The main text of web pages, chosen by how much text stands between tags.

A parser's events are cut into lines at block elements. A line of an article
has long text and few tags, a menu the reverse. The ratio is smoothed along the
page, so short lines amid long ones count as part of them, and a threshold
between the two clusters of ratios marks the lines of content. Menus, adverts
and footers are lines like all others here. What is returned are the regions
that lines of content fill, without the parts whose tags or names say that they
don't belong to an article, since footers and comments can be as wordy as one.
"""

from __future__ import annotations

import functools
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import small_batches
from eventide.sources.tables import read_table

SPREAD = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SPREAD) ** 2)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Elements whose text is never part of an article.
ASIDE = frozenset("head title script style noscript template svg iframe object canvas nav header footer aside form menu "
                  "button select textarea dialog".split())
# Elements that aren't shown as text at all.
UNSEEN = frozenset("head title script style noscript template svg iframe object canvas select textarea".split())
ROOTS = frozenset(["article", "main"])
REGIONS = ROOTS | frozenset("body div section td center blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Classes, ids and roles that mark such elements where a page has none of the tags above.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies copyright disqus footer header masthead menu nav navbar navigation newsletter notice notices "
                  "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget complementary contentinfo search".split())
COMMENTS = frozenset("comment comments reply replies disqus".split())
# Words that only say where such an element stands or what it lists, as in "site-header" or "related-posts".
# With any other word a name means something else: "no-sidebar", "search-algorithms".
PLACES = frozenset("site page main post entry blog global primary secondary top bottom left right mobile sticky".split())
LISTS = frozenset("area bar box buttons form icons items links list posts articles section signup thread".split())
_WORD = re.compile(r"[^\W_]+")

# How an element is set aside: by a name, so that an article inside counts again, with all it holds, or as not shown.
BY_NAME, WHOLLY, HIDDEN = 1, 2, 3


@functools.lru_cache(10_000)
def _marks(name: str) -> frozenset[str]:
    """The marks that a single class, id or role consists of, if it is made of nothing else."""
    words = [word for word in _WORD.findall(name.lower()) if not word.isdecimal()]
    while words and words[0] in PLACES:
        del words[0]
    while words and words[-1] in LISTS:
        del words[-1]
    return frozenset(words) if MARKS.issuperset(words) else frozenset()


def _set_aside(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    if tag in UNSEEN:
        return HIDDEN
    if tag in ASIDE:
        return WHOLLY
    if tag in ("html", "body"):
        return 0
    found = 0
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return HIDDEN
        # The id of a heading or section is an anchor that repeats its title.
        if name not in ("class", "id", "role") or not value or (name == "id" and tag in HEADINGS):
            continue
        for marks in map(_marks, value.split()):
            if not marks.isdisjoint(COMMENTS) or ("related" in marks and tag not in ROOTS):
                return WHOLLY
            if marks and tag not in ROOTS and not (name == "id" and tag == "section"):
                found = BY_NAME
    return found


class _Lines(HTMLParser):
    """Cuts a page into lines: text, number of tags, the region each belongs to, and whether it is set aside."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.rooted: set[int] = set()
        # Regions of articles inside elements that are set aside by name, with the article region around each or itself.
        self.inner: dict[int, int] = {}
        self.text: list[str] = []
        self.tags = 0
        self.regions = 0
        # Open elements that matter: (tag, how it is set aside, region, whether in an article).
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        _, outer, region, rooted = self.open[-1]
        aside = max(outer, _set_aside(tag, attrs))
        if aside > outer:
            self.end_line()
        if aside == BY_NAME and tag in ROOTS:
            self.regions += 1
            self.inner[self.regions] = region if rooted else self.regions
            aside, region, rooted = 0, self.regions, True
        elif tag in REGIONS and not rooted:
            self.regions += 1
            region, rooted = self.regions, tag in ROOTS
            if rooted:
                self.rooted.add(region)
        # Inside elements that are set aside, and articles in them, all tags are kept so that the right end tag closes them.
        if aside or tag in REGIONS or tag in ASIDE or region in self.inner:
            self.open.append((tag, aside, region, rooted))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag not in INLINE or self.open[at][1]:
            self.end_line()
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] != HIDDEN:
            self.text.append(data)

    def end_line(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.lines.append((text, self.tags, self.open[-1][2], self.open[-1][1] > 0))
                self.tags = 0


def _content(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios lie in the upper of two clusters; all of them where they don't differ."""
    weight = np.convolve(np.ones(len(ratios)), _KERNEL, "full")[3:-3]
    smooth = np.convolve(ratios, _KERNEL, "full")[3:-3] / weight
    cut = (smooth.min() + smooth.max()) / 2
    for _ in range(20):
        high = smooth >= cut
        if high.all():
            return high
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if moved == cut:
            break
        cut = moved
    return smooth >= cut


def _articles(page: _Lines, chosen: np.ndarray) -> list[tuple[str, int, bool]]:
    """(text, region, chosen) of the lines of the page's articles, or of all that isn't set aside where it has none.

    An article inside an element that is set aside by name can be the page's own, in an oddly named wrapper, or a
    teaser for another page. It is taken for the former if it isn't much shorter than the rest.
    """
    lines = [(text, region, bool(c)) for (text, _, region, aside), c in zip(page.lines, chosen, strict=True) if not aside]
    rooted = any(region in page.rooted for _, region, _ in lines)
    # All lines outside such articles count together, as region -1.
    sizes: dict[int, int] = {}
    for text, region, _ in lines:
        if region in page.inner or not rooted or region in page.rooted:
            group = region if region in page.inner else -1
            sizes[group] = sizes.get(group, 0) + len(text)
    enough = max(sizes.values(), default=0) / 2
    return [(text, page.inner.get(region, region), c) for text, region, c in lines
            if (sizes[region] >= enough if region in page.inner
                else region in page.rooted if rooted else sizes[-1] >= enough)]


def main_text(html: str) -> str:
    """The text of a page's article: character references decoded, white space single, blocks joined by a blank."""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and html[last + 1:last + 2].strip(" =0123456789"):
        html = html[:last]  # a tag that was cut off
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    lines = _articles(parser, _content(np.array([len(text) / max(tags, 1) for text, tags, _, _ in parser.lines])))
    if not lines:
        return ""
    sizes, regions, chosen = (np.array(column) for column in zip(*((len(text), region, c) for text, region, c in lines), strict=True))
    inside, total = np.bincount(regions, sizes * chosen), np.bincount(regions, sizes)
    kept = inside >= np.maximum(total / 2, 1)
    kept[np.argmax(inside if inside.any() else total)] = True
    return " ".join(text for text, region, _ in lines if kept[region])


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, which replaces a column of that name.

    A null page, or one without text, gives an empty text. Rows stay as they are, repeated ones included.
    """
    small_batches(pages.sparkSession)
    extract = F.arrow_udf(lambda pages: pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string()),
                          "string")
    return pages.withColumn(text_col, extract(F.col(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each crawled page and its length in characters."""
    pages = extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
