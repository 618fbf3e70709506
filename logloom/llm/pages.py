"""Main text of web pages, with what neighbouring pages share taken out.

Pages of one host whose URLs lie close together are usually made from the same
template. Each page is read as lines of text and aligned with the nearest
pages by the longest common subsequence of lines; shared lines are the
template's and go. Markup settles what the comparison can't see: elements that
are never part of an article go even if no neighbour repeats them, and lines
inside an article element stay even if a copy of the article lies next door.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind begins.
OPEN_ENDED = frozenset("dd dt li option p td th tr".split())
#: Elements whose content is no running text at all.
NO_TEXT = frozenset("audio button canvas head iframe math noscript object script select style svg template textarea title video".split())
#: Elements that hold none of a page's own text, unless they enclose the page.
ASIDE = NO_TEXT | frozenset("aside dialog footer form menu nav".split())
#: Names in an element's class, id or role that mark what isn't part of the article.
ASIDE_NAMES = frozenset(
    """ad ads advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer gdpr masthead menu menubar nav navbar navigation newsletter notice notification popup promo promotion related replies search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Of these only whole names count: page builders put "widget" in the names of any element.
WHOLE_NAMES = frozenset(["widget"])
#: First words of names that tell what an element lacks or has beside it.
NOT_ITSELF = frozenset("has no with without".split())
ARTICLE = frozenset(["article", "main"])


def names_aside(names: str | None) -> bool:
    """Whether any of the names is an aside's, as a whole or by its first or last word, such as ``ad-slot`` or ``site_footer``."""
    for name in (names or "").lower().split():
        words = re.split("[-_]+", name)
        if name in ASIDE_NAMES or words[0] not in NOT_ITSELF and not (ASIDE_NAMES - WHOLE_NAMES).isdisjoint((words[0], words[-1])):
            return True
    return False


@dataclass(eq=False)
class Aside:
    """An element that looks like an aside, while it is open and after."""

    tag: str
    articles: int  # how many were open where it began
    depth: int = 1
    holds_page: bool = False


class LineReader(HTMLParser):
    """Collects a page's lines of text with whether each lies in an article and in an aside."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self._found: list[tuple[str, bool, bool, tuple[Aside, ...]]] = []
        self._text: list[str] = []
        self._articles = 0
        self._mains = 0
        self._asides: list[Aside] = []  # those that are open, the outermost first

    def _break(self) -> None:
        line = " ".join("".join(self._text).split())
        if line:
            self._found.append((line, self._articles > 0, self._mains > 0, tuple(self._asides)))
        self._text = []

    def _innermost(self, tag: str) -> Aside | None:
        return next((aside for aside in reversed(self._asides) if aside.tag == tag), None)

    def _end(self, aside: Aside) -> None:
        del self._asides[self._asides.index(aside) :]
        self._articles = aside.articles

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and not self._articles:
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        return any(name in ("class", "id", "role") and names_aside(value) for name, value in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._break()
        if tag in VOID:
            return
        if tag in OPEN_ENDED and self._asides and self._asides[-1].tag == tag and self._asides[-1].depth == 1:
            self._break()
            self._end(self._asides[-1])
        same = self._innermost(tag)
        if not (self._asides and self._asides[-1].tag in NO_TEXT) and self._is_aside(tag, attrs):
            if tag in INLINE:
                self._break()
            self._asides.append(Aside(tag, self._articles))
        elif same:
            same.depth += 1
        elif tag in ARTICLE:
            self._articles += 1
            self._mains += tag == "main"
            if tag == "main" or all(aside.tag == "form" for aside in self._asides):
                for aside in self._asides:
                    aside.holds_page = aside.tag not in NO_TEXT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        same = self._innermost(tag)
        if tag not in INLINE or same:
            self._break()
        if same:
            same.depth -= 1
            if not same.depth:
                self._end(same)
        elif tag in ARTICLE:
            self._mains = max(0, self._mains - (tag == "main"))
            self._articles = max(self._asides[-1].articles if self._asides else 0, self._articles - 1)

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def close(self) -> None:
        super().close()
        self._break()
        if not any(inside and not asides for _, inside, _, asides in self._found):
            self._find_wrappers()
        lines = [(line, inside, main, any(not aside.holds_page for aside in asides)) for line, inside, main, asides in self._found]
        # Where the page marks its main part, articles outside of it are teasers of others.
        has_main = any(main and not aside for _, _, main, aside in lines)
        self.lines = [(line, main if has_main else inside, aside) for line, inside, main, aside in lines]

    def _find_wrappers(self) -> None:
        """Elements with most of the page's text are no asides, if no article lies outside of all asides."""
        sizes: Counter[Aside] = Counter()
        total = 0
        for line, _, _, asides in self._found:
            if not any(aside.tag in NO_TEXT for aside in asides):
                total += len(line)
                sizes.update(dict.fromkeys(asides, len(line)))
        for aside, size in sizes.items():
            aside.holds_page |= 2 * size > total


def read_lines(html: str | None) -> list[tuple[str, bool, bool]]:
    """The page's lines: text, whether it lies in an article, whether it lies in an aside."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    return reader.lines


def common_lines(a: list, b: list) -> list[int]:
    """Which lines of ``a`` belong to a longest common subsequence with ``b``.

    Lines that the other page lacks are left out first. Each remaining line of
    ``b`` then takes one step of the usual table, whose rows are the bits of a
    single number.
    """
    in_a, in_b = set(a), set(b)
    kept = [i for i, line in enumerate(a) if line in in_b]
    b = [line for line in b if line in in_a]
    places: dict = {}
    for bit, i in enumerate(kept):
        places[a[i]] = places.get(a[i], 0) | 1 << bit
    every = (1 << len(kept)) - 1
    row, rows = every, []
    for line in b:
        match = row & places[line]
        row = (row + match | row & ~match) & every
        rows.append(row)
    # A zero bit marks a line at which the common subsequence grows by one.
    found, last = [], len(kept) - 1
    step = len(rows) - 1
    while step >= 0 and last >= 0:
        before = rows[step - 1] if step else every
        zeros = ~rows[step] & (1 << last + 1) - 1
        if not zeros:
            break
        last = zeros.bit_length() - 1
        if before >> last & 1:
            found.append(kept[last])
            last -= 1
        step -= 1
    return found[::-1]


def own_lines(lines: list[tuple[str, bool, bool]]) -> tuple[list[str | None], bool]:
    """The lines that may be the page's own, None for the others, and whether markup alone tells them.

    It does where an article is marked: then only the article's lines are the page's own.
    """
    marked = any(inside and not aside for _, inside, aside in lines)
    return [None if aside or marked and not inside else line for line, inside, aside in lines], marked


def hash_lines(lines: list[tuple[str, bool, bool]]) -> bytes:
    return np.array([xxhash.xxh3_64_intdigest(line) for line, _, _ in lines], np.uint64).tobytes()


def shared_lines(hashes: bytes, neighbours: Iterable[bytes]) -> list[bool]:
    """For each line of a page whether it is among those that the page has in common with a neighbour."""
    own = np.frombuffer(hashes, np.uint64).tolist()
    shared = np.zeros(len(own), bool)
    for other in neighbours:
        shared[common_lines(own, np.frombuffer(other, np.uint64).tolist())] = True
    return shared.tolist()


def with_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Each row of a partition between the one before and the one after it, or None at its ends."""
    before = current = None
    for after in chain(chain.from_iterable(batch.itertuples(index=False) for batch in batches), [None]):
        if current is not None:
            yield before, current, after
        before, current = current, after


def compare_neighbours(pages: DataFrame) -> DataFrame:
    """Which lines each page shares with the nearest pages on its host, as ``key`` and ``shared``.

    ``pages`` has a page's ``key``, ``host``, ``path``, its lines' ``hashes``,
    and whether it is ``marked`` and so needs no answer. They are put in
    order of host and path and split over tasks by ranges of both, so a host with
    many pages is shared by many tasks. The pages at the ends of the ranges are
    compared afterwards. Driver and tasks hold one number for each range.
    """
    # Stored, so that the ranges stay as they are.
    ordered = pages.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key").drop("path").checkpoint()
    ordered = ordered.withColumn("range", F.spark_partition_id())
    sizes = dict(ordered.groupBy("range").count().sort("range").collect())
    last_place = {number: 2 * number + (size > 1) for number, size in sizes.items()}
    following = dict(pairwise(sizes))
    previous = {after: before for before, after in following.items()}

    def compare(page: tuple, near: Iterable[tuple]) -> tuple[str, list[bool]]:
        return page.key, shared_lines(page.hashes, [other.hashes for other in near if other.host == page.host])

    def compare_inner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (compare(page, (before, after)) for before, page, after in with_neighbours(batches) if before and after and not page.marked)
        while rows := list(islice(found, 1_000)):
            yield pd.DataFrame(rows, columns=["key", "shared"])

    def find_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first and last page of a range, each at a place of its own, together with the pages around them."""
        rows = []
        for before, page, after in with_neighbours(batches):
            if before and after:
                continue
            place = last_place[page.range] if before else 2 * page.range
            rows += [(place, False, page), *((place, True, other) for other in (before, after) if other)]
            if not before and page.range in previous:
                rows.append((last_place[previous[page.range]], True, page))
            if not after and page.range in following:
                rows.append((2 * following[page.range], True, page))
        yield pd.DataFrame([(place, near, row.key, row.host, row.marked, row.hashes) for place, near, row in rows], columns=["place", "near", "key", "host", "marked", "hashes"])

    def compare_ends(group: pd.DataFrame) -> pd.DataFrame:
        (page,) = group[~group["near"]].itertuples(index=False)
        found = [] if page.marked else [compare(page, group[group["near"]].itertuples(index=False))]
        return pd.DataFrame(found, columns=["key", "shared"])

    answer = "key string, shared array<boolean>"
    ends = ordered.mapInPandas(find_ends, "place long, near boolean, key string, host string, marked boolean, hashes binary")
    return ordered.mapInPandas(compare_inner, answer).union(ends.groupBy("place").applyInPandas(compare_ends, answer))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Each page's id, URL and main ``text``.

    Each page is compared with the one before and the one after it on its
    host, in order of URL path. Pages of a host with the same html count as one,
    at the first of their paths. Comparing takes only the hashes of lines; html is
    read where it is stored.

    Pages without html have an empty text. Pages without a URL come from one
    nameless host. Repeated rows are kept. Other columns are ignored; an empty
    table gives no rows.
    """
    kinds = dict(pages.dtypes)
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    html = F.coalesce(F.col(html_column), F.lit(""))
    given = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"), html.alias("html"))
    given = given.withColumn("key", F.md5(F.concat("host", F.lit(" "), "html").cast("binary")))

    def hash_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [read_lines(html) for html in batch["html"]]
            yield batch.drop(columns="html").assign(marked=[own_lines(lines)[1] for lines in read], hashes=[hash_lines(lines) for lines in read])

    def read_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = [own_lines(read_lines(html)) for html in batch["html"]]
            # Marked pages look nothing up; keys of their own keep copies of them from meeting in one task.
            keys = [f"{key} {number}" if marked else key for number, (key, (_, marked)) in enumerate(zip(batch["key"], read))]
            yield batch[["id", "url"]].assign(key=keys, lines=[lines for lines, _ in read])

    hashed = given.select("key", "host", "path", "html").mapInPandas(hash_pages, "key string, host string, path string, marked boolean, hashes binary")
    once = hashed.where("length(hashes) > 0").groupBy("key", "host", "marked", "hashes").agg(F.min("path").alias("path"))
    read = given.select("id", "url", "key", "html").mapInPandas(read_pages, f"id {kinds[id_column]}, url {kinds[url_column]}, key string, lines array<string>")
    own = F.filter("lines", lambda line, i: ~F.coalesce(F.get("shared", i), F.lit(False)))
    return read.join(compare_neighbours(once), "key", "left").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), F.array_join(own, " ").alias("text")
    )
