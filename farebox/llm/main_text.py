"""The main text of web pages, from containers that the pages of a host agree on.

Pages of one host share a layout, so the place of the article is decided by all of
them together:

1. Each page scores its containers: a block of text counts for the container it
   stands in, half as much for the next one out, and linked text counts against it.
   From the best one it goes outwards while that adds more text than links, so that
   headings and leads beside the text come along.  That container's path (tags with their first class, without digits) is the
   page's vote.
2. Spark adds up the votes per host.
3. Each page gives the text of the containers on its host's winning path, or of its
   own best container where it has none there.

Menus, site headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand, by tag or by the words in their
class and id.  Such a word counts only if it names the element itself ("sidebar", not
"has-sidebar"), and not for an element that holds the page's article and most of its
text.  A page that would have no text gives what these words marked.  Character references are decoded, white space becomes one space.
Broken and cut-off markup is read as far as it goes.  A null or empty page has the
text "".  Pages without a readable address form a host of their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize

CONTAINERS = frozenset("html body main article section div td center".split())
# Elements whose text never belongs to an article.
DROPPED_TAGS = frozenset(
    "head nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split()
)
# Words in a class or id that mark such parts.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal "
    "newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar widget footer "
    "comment comments disqus respond replies share sharing social related recommended recommendations".split()
)
# Words beside a listed one that tell what an element has or allows, not what it is.
HAVING = frozenset("has have with without no hide show".split())
ALLOWING = frozenset("open closed enabled disabled on off".split())
# Elements that an article has and the marked parts of a page have not.
LANDMARKS = frozenset("h1 article main".split())
# Elements without content, which never close.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a line of their own; all others stand inside a line, even inside a word.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements that a new one of the key's kind closes, if they are still open in the same table.
CLOSED_BY = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
# Parts that the pages of one host are split into when they meet their host's path.
HOST_PARTS = 64
# The paths of all hosts go to every executor only up to this many characters in all.
SHARED_CHARS = 1 << 24
# Elements that usually hold the article count more.
FAVOURED = {"article": 3.0, "main": 2.0}
WORD = re.compile(r"[a-z]+")


def names_dropped_part(names: str) -> bool:
    """Whether a name in a class or id calls its element a part that is left out."""
    for name in names.split():
        words = WORD.findall(name)
        if any(w in DROPPED_WORDS and HAVING.isdisjoint(words[:k]) and ALLOWING.isdisjoint(words[k + 1 :]) for k, w in enumerate(words)):
            return True
    return False


class _Open(NamedTuple):
    """An open element."""

    tag: str
    path: int  # of the container it is or stands in
    mark: int  # the element marked by class or id that it is or stands in
    linked: bool = False
    in_article: bool = False


class _Page(HTMLParser):
    """The text of a page in pieces, each with the container and the marked element it stands in.

    Paths and marked elements are numbered in page order and know only the one
    around them, so that deeply nested pages take no more room than flat ones.
    Number 0 stands around all others.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.containers: list[int] = []  # places of the open containers
        self.dropped_at = 0  # place of the open element whose text is left out
        self.paths = [(0, "")]  # (path around it, tag and class)
        self.numbers: dict[tuple[int, str], int] = {}
        self.marks = [0]  # mark around each
        self.with_landmark = {0}
        self.pieces: list[tuple[str, bool, int, int]] = []
        self.feed(html)
        self.close()
        held = [0] * len(self.marks)
        for data, _, _, mark in self.pieces:
            held[mark] += len(data.strip())
        for mark in range(len(held) - 1, 0, -1):
            held[self.marks[mark]] += held[mark]
            if mark in self.with_landmark:
                self.with_landmark.add(self.marks[mark])
        self.left_out = [False]
        for mark in range(1, len(held)):
            small = mark not in self.with_landmark or 2 * held[mark] <= held[0]
            self.left_out.append(small or self.left_out[self.marks[mark]])

    def close_from(self, place: int) -> None:
        """Close the open element at ``place`` and all inside it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()
        while self.containers and self.containers[-1] >= place:
            self.containers.pop()
        if self.dropped_at >= place:
            self.dropped_at = 0

    def last(self, *tags: str) -> int:
        """Place of the innermost open element with one of these tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def handle_starttag(self, tag: str, attributes) -> None:
        if tag in BLOCK_TAGS:
            self.pieces.append((" ", False, 0, 0))
        if tag in VOID_TAGS:
            return
        if tag in CLOSED_BY and self.last(*CLOSED_BY[tag]) > self.last("table"):
            self.close_from(self.last(*CLOSED_BY[tag]))
        around, place = self.open[-1], len(self.open)
        self.places[tag].append(place)
        if self.dropped_at:
            self.open.append(around._replace(tag=tag))
            return
        given = {k: (v or "").lower() for k, v in attributes if k in ("class", "id", "hidden")}
        if tag in DROPPED_TAGS or "hidden" in given or (tag == "header" and not around.in_article):
            self.dropped_at = place
            self.open.append(around._replace(tag=tag))
            return
        path, mark = around.path, around.mark
        if given and tag not in ("html", "body") and names_dropped_part(f"{given.get('class', '')} {given.get('id', '')}"):
            self.marks.append(mark)
            mark = len(self.marks) - 1
        elif tag in LANDMARKS:
            self.with_landmark.add(mark)
        if tag in CONTAINERS:
            first = re.sub(r"[\d/_-]+", "", given.get("class", "").split()[0]) if given.get("class", "").strip() else ""
            step = (path, f"{tag}.{first}" if first else tag)
            path = self.numbers.setdefault(step, len(self.paths))
            if path == len(self.paths):
                self.paths.append(step)
            self.containers.append(place)
        self.open.append(_Open(tag, path, mark, around.linked or tag == "a", around.in_article or tag in FAVOURED))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.pieces.append((" ", False, 0, 0))
        place = self.last(tag)
        # An end tag closes what was left open inside, but a stray one never closes a container.
        if place and (tag in CONTAINERS or tag in DROPPED_TAGS or not self.containers or self.containers[-1] <= place):
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if not self.dropped_at:
            _, path, mark, linked, _ = self.open[-1]
            self.pieces.append((data, linked, path, mark))

    def text(self, path: str | None = None, marked_too: bool = False) -> str:
        """The text in the containers at ``path``, or all of it."""
        target = 0
        for name in path.split("/") if path else ():
            target = self.numbers.get((target, name), -1)
        inside = [target == 0]
        for number in range(1, len(self.paths)):
            inside.append(number == target or inside[self.paths[number][0]])
        found = (
            data for data, _, number, mark in self.pieces
            if data == " " or (inside[number] and (marked_too or not self.left_out[mark]))
        )
        return " ".join("".join(found).split())

    def best_path(self) -> str:
        """Path of the container that holds the article; "" if no container has text."""
        tags = [name.partition(".")[0] for _, name in self.paths]
        scores, sizes = [0.0] * len(tags), [0] * len(tags)
        seen = set()
        for data, linked, path, mark in self.pieces:
            if path and not self.left_out[mark]:
                size = len(data.strip()) * (-1 if linked else 1)
                sizes[path] += size
                for share, number in ((1.0, path), (0.5, self.paths[path][0])):
                    if number:
                        scores[number] += share * size * FAVOURED.get(tags[number], 1.0)
                        seen.add(number)
        for number in range(len(tags) - 1, 0, -1):
            sizes[self.paths[number][0]] += sizes[number]
        # Of equal containers, the first on the page.
        best = outer = max(seen, key=lambda number: (scores[number], -number), default=0)
        while tags[outer] not in FAVOURED:
            outer = self.paths[outer][0]
            if tags[outer] in ("", "html", "body") or sizes[outer] < sizes[best]:
                break
            if sizes[outer] > sizes[best]:
                best = outer
        names = []
        while best:
            best, name = self.paths[best]
            names.append(name)
        return "/".join(reversed(names))


def best_path(html: str | None) -> str:
    return _Page(html or "").best_path()


def text_at(html: str | None, host_path: str | None) -> str:
    """Text of the host's container, else of the page's own best one, else of the whole page."""
    page = _Page(html or "")
    return (host_path and page.text(host_path)) or page.text(page.best_path() or None) or page.text() or page.text(marked_too=True)


def host_of(url):
    """The host named in an address, in lower case; "" if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page (``page_id``, ``url``, ``html``)."""

    @F.pandas_udf("string")
    def votes(html: pd.Series) -> pd.Series:
        return html.map(best_path)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for page in batches:
            text = [text_at(*of) for of in zip(page["html"], page["host_path"])]
            yield page[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    counts = hosted.groupBy("host", votes("html").alias("own_path")).agg(F.count("*").alias("pages")).filter("own_path <> ''")
    most = F.min(F.struct(-F.col("pages"), "own_path"))["own_path"]
    winners = materialize(counts.groupBy("host").agg(most.alias("host_path")), "host-paths")
    chars = winners.agg(F.sum(F.length("host") + F.length("host_path"))).first()[0] or 0
    if chars <= SHARED_CHARS:
        joined = hosted.join(F.broadcast(winners), "host", "left")
    else:
        # A host may have most of all pages, so its path is repeated for each part of them.
        parted = hosted.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
        winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        joined = parted.join(winners, ["host", "part"], "left")
    kinds = dict(pages.dtypes)
    return joined.select("page_id", "url", "html", "host_path").mapInPandas(
        extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long"
    )
