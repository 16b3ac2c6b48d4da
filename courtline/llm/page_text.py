"""Main text of web pages, chosen by the text-to-tag ratio of their lines.

The standard library's parser streams events. They become lines: stretches of text between
block-level tags. Each line's ratio of text length to tags is smoothed with a Gaussian, and lines
above a threshold form the content region. The text is everything in the element that holds the
region (an article, a main element, or the closest common ancestor), short lines included, less the
parts that are marked as something else: menus, headers, footers, sidebars, notices, adverts, forms
and reader comments. A marked element around the article itself is a wrapper and stays.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.corpus import free_name, scan, text_of

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; any other tag ends the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head header iframe menu nav noscript object "
    "script select style svg template textarea title".split())
#: Elements that hold an article.
ROOTS = ("article", "main")
#: Elements that group lines of text.
CONTAINERS = frozenset("article body center div main section td".split())
#: Words of class, id and role values that mark other parts of a page.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer form gdpr header masthead menu nav navbar navigation newsletter "
    "notice notices notification popup promo related replies reply respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Words that say what an element has beside it or lacks, not what it is.
QUALIFIERS = frozenset(("has", "no", "with", "without"))
#: Words that an id may have beside these and still name a part of the page. Other ids are made from headings.
PLACES = frozenset(
    "area bar block bottom box container content left list main modal overlay page panel right section site the top "
    "wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new one of these closes an open one.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

SIGMA = 2
SPREAD = 0.5


def names_other_part(marks: str) -> bool:
    """Whether class and role values name another part of the page."""
    for mark in marks.lower().split():
        words = re.findall("[a-z]+", mark)
        if any(word in OTHER_PARTS and before not in QUALIFIERS
               for before, word in zip(["", *words], words, strict=False)):
            return True
    return False


def is_other_part(identifier: str) -> bool:
    """Whether an id names another part of the page and nothing else."""
    words = set(re.findall("[a-z]+", identifier.lower()))
    return bool(words & OTHER_PARTS) and words <= OTHER_PARTS | PLACES


class LineReader(HTMLParser):
    """Collects (text, tags, number of the element around it) for every line outside dropped elements.

    Elements are numbered from 1 as they open, so a parent's number is smaller than its children's. ``parents``
    links them; 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents = [0]
        self.roots: dict[int, str] = {}
        self.other_roots: set[int] = set()
        self.containers: set[int] = set()
        self.marked: set[int] = set()
        self.open: list[tuple[str, int, bool]] = []
        self.names: Counter[str] = Counter()
        self.hidden = self.tags = 0
        self.text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
        self.text, self.tags = [], 0

    def close_from(self, position: int) -> None:
        for name, _, hides in self.open[position:]:
            self.hidden -= hides
            self.names[name] -= 1
        del self.open[position:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
            if tag in SELF_CLOSING:
                for i in range(len(self.open) - 1, -1, -1):
                    name = self.open[i][0]
                    if name == tag:
                        self.close_from(i)
                    if name not in INLINE:
                        break
        self.tags += 1
        if tag in VOID:
            return
        marks = " ".join(value or "" for key, value in attrs if key in ("class", "role"))
        marked = tag not in ("html", "body") and (names_other_part(marks) or tag not in HEADINGS and any(
            is_other_part(value or "") for key, value in attrs if key == "id"))
        hides = tag in DROPPED or (marked and tag in INLINE)
        number = len(self.parents)
        self.parents.append(self.open[-1][1] if self.open else 0)
        if marked and tag not in ROOTS:
            self.marked.add(number)
        self.open.append((tag, number, hides))
        self.names[tag] += 1
        self.hidden += hides
        if tag in ROOTS:
            self.roots[number] = tag
            if marked:
                self.other_roots.add(number)
        if tag in CONTAINERS:
            self.containers.add(number)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1 if self.names[tag] else -1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)

    def nearest(self, chosen: Collection[int]) -> list[int]:
        """For each element the innermost chosen one that it is or lies in, 0 if there is none."""
        found = [0]
        for number in range(1, len(self.parents)):
            found.append(number if number in chosen else found[self.parents[number]])
        return found

    def sums(self, lines: Iterable[tuple[int, int]]) -> list[int]:
        """For each element the sum over the (element, value) pairs of what lies in it."""
        total = [0] * len(self.parents)
        for number, value in lines:
            total[number] += value
        for number in range(len(total) - 1, 0, -1):
            total[self.parents[number]] += total[number]
        return total

    def drop_other_parts(self) -> None:
        """Leave out lines in marked elements, except those that wrap the page's article."""
        if self.marked:
            other = self.nearest(self.marked - self.wrappers())
            self.lines = [line for line in self.lines if not other[line[2]]]

    def wrappers(self) -> set[int]:
        """Marked elements around the longest article or main element, or else around most of the text."""
        mark = self.nearest(self.marked)
        root = self.nearest(self.roots.keys() - self.other_roots)
        held, own = Counter(), Counter()
        for text, _, number in self.lines:
            own[mark[number]] += len(text)
            # Text of a marked part within an article is not the article's.
            if root[number] > mark[number]:
                held[root[number]] += len(text)
        for number in sorted(held.keys() | self.roots.keys(), reverse=True):
            outer = root[self.parents[number]]
            if held[number] and outer > mark[number]:
                held[outer] += held[number]
        plain = own.pop(0, 0)
        held = +held
        if held:
            inner, size = min(held.items(), key=lambda item: (-item[1], item[0]))
            enough = size > plain
        else:
            inner, size = own.most_common(1)[0] if own else (0, 0)
            enough = 2 * size > plain + own.total()
        around, number = set(), mark[inner] if enough else 0
        while number:
            around.add(number)
            number = mark[self.parents[number]]
        return around


def smooth(values: list[float], sigma: float = SIGMA) -> list[float]:
    """Gaussian average of each value and its neighbours within three deviations."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(reach + 1)]
    out = []
    for i in range(len(values)):
        near = range(max(0, i - reach), min(len(values), i + reach + 1))
        out.append(sum(values[j] * weights[abs(i - j)] for j in near)
                   / sum(weights[abs(i - j)] for j in near))
    return out


def content_root(reader: LineReader) -> int:
    """Number of the element that holds the content region, 0 for the whole page."""
    lines = reader.lines
    ratios = smooth([len(text) / max(1, tags) for text, tags, _ in lines])
    mean = sum(ratios) / len(ratios)
    spread = math.sqrt(sum((x - mean) ** 2 for x in ratios) / len(ratios))
    region = [line for line, x in zip(lines, ratios, strict=True) if x >= mean - SPREAD * spread]
    for kind in ROOTS:
        inner = reader.nearest({n for n, name in reader.roots.items() if name == kind})
        outer = [0]
        for number, parent in enumerate(reader.parents[1:], 1):
            outer.append(outer[parent] or (number if inner[number] == number else 0))
        held: Counter[int] = Counter()
        for text, _, number in region:
            held[outer[number]] += len(text)
        root, size = held.most_common(1)[0]
        # A teaser or a quote can be marked as an article too; the page's own holds most of the region.
        if root and 2 * size > held.total():
            return root
    # No such element: the innermost container with all of the region and most of the page's text.
    share = reader.sums((number, len(text)) for text, _, number in lines)
    whole = reader.sums((number, 1) for _, _, number in region)
    return max((n for n in reader.containers if 2 * share[n] > share[0] and whole[n] == len(region)), default=0)


def main_text(html: str) -> str:
    """The page's article as one line of text; empty if it has none."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    reader.drop_other_parts()
    if not reader.lines:
        return ""
    root = content_root(reader)
    inside = reader.nearest({root}) if root else None
    return " ".join(text for text, _, number in reader.lines if not root or inside[number])


def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([main_text(x.as_py() or "") for x in batch], pa.string())


page_text = F.arrow_udf(_extract, T.StringType()).asNondeterministic()


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of ``html``.

    Null and empty pages give an empty text. Repeated rows stay. A name that is taken gets a
    trailing underscore.
    """
    return df.withColumn(free_name(df, text), page_text(text_of(html)))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = scan(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text",
                                      F.char_length("text").cast("long").alias("n_chars"))
