"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, raised where few of them stand
in links.  Article text sits in elements whose children are dense, so the subtree with the
largest sum of child densities is taken.  The lowest density on the path from it up to the body
is the threshold: other subtrees at least that dense belong to the text as well.

Names such as "sidebar" mark page furniture, but wrappers of an article can have them too.  So a
name leaves an element out only if the densest part of the page is elsewhere.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
IN_HEAD = set("base basefont bgsound link meta title noscript noframes script style template".split())
UNSEEN = set("head title script style noscript template iframe object svg math canvas audio video".split())
CHROME_TAGS = set("nav footer aside form button select textarea input dialog menu".split())
CHROME_ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
CHROME_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe signup login nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager toolbar sidebar widget related recommended share sharing social "
    "header masthead footer copyright comment comments disqus reply replies respond discussion hidden".split())
#: Wrappers of an article have classes for a state ("comments-open"), a layout ("content-sidebar-wrap")
#: or content ("post").
STATE_NAMES = set("has with no without open closed".split())
LAYOUT_NAMES = set("header nav navbar navigation menu breadcrumb breadcrumbs toolbar sidebar widget banner share "
                   "sharing social hidden".split())
CONTENT_NAMES = set("article content entry main page post story text".split())
#: Other named elements count this much in the search for the densest part, since comments and
#: notices can be longer than a short article.
NAMED_WEIGHT = 0.02
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"},
              "th": {"table", "tr"}, "option": {"select"}}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Page(HTMLParser):
    """Elements in page order, each with its parent, and the texts between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped = ["html"], [0], [False]
        self.named, self.weights = [False], [1.0]    # left out unless the densest part is inside
        self.texts: list[tuple[int, str]] = []       # element and text; element -1 ends a block
        self.open = [0]
        self.places: dict[str, list[int]] = defaultdict(list)       # of each tag among the open elements

    def _is_chrome(self, tag: str, attrs: list) -> bool:
        given = dict(attrs)
        if tag in ("html", "body", "main"):
            return False
        if tag == "header":
            return not self._in_article()
        if tag in UNSEEN or tag in CHROME_TAGS or (given.get("role") or "").lower() in CHROME_ROLES:
            return True
        if "hidden" in given or (given.get("aria-hidden") or "").lower() == "true":
            return True
        return bool(re.search(r"display\s*:\s*none", given.get("style") or "", re.I))

    def _name_weight(self, tag: str, attrs: list) -> float | None:
        """None without a name of page furniture, else how much the element's density counts."""
        if tag in ("html", "body", "main") or tag == "article" and not self.places["article"]:
            return None
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".split()
        parts = [{part.lower() for part in _NAME_PARTS.findall(name)} for name in names]
        found = CHROME_NAMES & set().union(*parts)
        if not found or found == {"header"} and self._in_article():
            return None
        for own in parts:
            chrome = own & CHROME_NAMES
            if own & STATE_NAMES if chrome else own & CONTENT_NAMES:
                return 1.0
            if chrome and own > chrome and chrome <= LAYOUT_NAMES:
                return 1.0
        return NAMED_WEIGHT

    def _in_article(self) -> bool:
        """Whether an article is open; its header is a title block and part of the text."""
        return bool(self.places["article"] or self.places["main"])

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in IN_HEAD and self.tags[self.open[-1]] == "head":
            self._close({"head"}, set())             # </head> may be left out
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], KEEPS_OPEN[tag])
        elif tag not in INLINE:
            self._close({"p"}, {"table", "button", "object"})
        if tag not in INLINE:
            self.texts.append((-1, ""))
        elif tag == "br":
            self.texts.append((self.open[-1], " "))
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or self._is_chrome(tag, attrs))
        weight = None if self.dropped[-1] else self._name_weight(tag, attrs)
        self.named.append(weight is not None)
        self.weights.append(min(self.weights[parent], 1.0 if weight is None else weight))
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)             # "/>" does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in ("body", "html") else {"body"})
        if tag not in INLINE:
            self.texts.append((-1, ""))

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self._close({"head"}, set())
        self.texts.append((self.open[-1], data))

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of ``tags``, if it lies inside the nearest limit."""
        at, limit = (max((self.places[t][-1] for t in some if self.places[t]), default=0) for some in (tags, limits))
        if at and at >= limit:
            for index in self.open[at:]:
                self.places[self.tags[index]].pop()
            del self.open[at:]


def _densities(page: _Page) -> list[float]:
    """Composite text density of every element, menus and other page furniture included."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for at, text in page.texts:
        if at >= 0 and page.tags[at] not in UNSEEN:
            chars[at] += len("".join(text.split()))
    for i in range(n - 1, 0, -1):
        if page.tags[i] in UNSEEN:
            continue
        link = page.tags[i] == "a"
        if link:
            link_chars[i], link_tags[i] = chars[i], tags[i]
        up = page.parents[i]
        chars[up] += chars[i]
        tags[up] += tags[i] + 1
        link_chars[up] += link_chars[i]
        link_tags[up] += link_tags[i] + link
    share = link_chars[0] / max(1, chars[0])
    out = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        if not c:
            out.append(0.0)
            continue
        t, lc, lt, plain = max(1, t), max(1, lc), max(1, lt), max(1, c - lc)
        base = math.log(c / plain * lc + share * c + math.e)
        out.append(c / t * math.log(max(1.0, c / lc * t / lt)) / max(1.0, math.log(base)))
    return out


def _drop_named(page: _Page, density: list[float]) -> None:
    """Drop the elements named as page furniture, except those around the densest part."""
    if not any(page.named):
        return
    n = len(page.tags)
    weighted = [0.0 if out else d * w for d, w, out in zip(density, page.weights, page.dropped)]
    sums, largest = [0.0] * n, [0] * n               # of the children; 0: none
    for i in range(1, n):
        up = page.parents[i]
        sums[up] += weighted[i]
        if weighted[i] > (weighted[largest[up]] if largest[up] else 0):
            largest[up] = i
    at = max(range(n), key=lambda i: (max(sums[i], weighted[i]), -i))
    around = {at}
    while largest[at] and weighted[largest[at]] * 2 > sums[at]:      # most of it is in one child
        at = largest[at]
        around.add(at)
    at = min(around)
    while at:
        at = page.parents[at]
        around.add(at)
    for i in range(1, n):
        page.dropped[i] = page.dropped[i] or page.dropped[page.parents[i]] or page.named[i] and i not in around


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, all white space single."""
    page = _Page()
    page.feed(html or "")
    page.close()
    density = _densities(page)
    _drop_named(page, density)
    n = len(page.tags)
    sums = [0.0] * n
    own = [False] * n                                # text directly in the element
    for i in range(1, n):
        if not page.dropped[i]:
            sums[page.parents[i]] += density[i]
    for at, text in page.texts:
        if at >= 0 and not page.dropped[at] and text.strip():
            own[at] = True
    sums = [max(s, d) if o else s for s, d, o in zip(sums, density, own)]
    best = max(range(n), key=lambda i: (sums[i], -i))
    if not sums[best]:                               # no density to go by: whatever text there is
        best = 0
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    path = [i for i in path if page.tags[i] != "html"] or path
    threshold = min(density[i] for i in path)
    on_path = set(path)
    for i in path:                                   # a part of an article stands for all of it
        if page.tags[i] in ("article", "main"):
            best = i
    inside_article = page.tags[best] in ("article", "main")
    taken = [False] * n
    for i in range(n):
        dense = not inside_article and i and page.tags[i] not in INLINE and density[i] >= threshold > 0 and i not in on_path
        taken[i] = not page.dropped[i] and (i == best or dense or (i > 0 and taken[page.parents[i]]))
    return " ".join("".join(" " if at < 0 else text for at, text in page.texts if at < 0 or taken[at]).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as column ``name`` (replaced if there).

    Leaves out menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments.  A null page, or one without text, gives an empty string.  All
    rows and other columns are kept.
    """
    columns = [c for c in pages.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [main_text(h.as_py()) for h in part.column(name)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*columns, name])

    rows = pages.select(*columns, F.col(html_col).cast("string").alias(name))
    return rows.mapInArrow(run, rows.schema)
