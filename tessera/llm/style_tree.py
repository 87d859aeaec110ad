"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree. A node stands for elements with the same tags
and classes from the root down. Two entropies over the host's pages give the importance of a
node: that of its look (kinds of child elements), and that of each piece of content (a link,
list item or paragraph). Content that stands in a node of every page, in whatever order, has
the greatest entropy and no importance: menus, notices and footers. Pieces of articles stand
on one page each. Nodes of low importance are removed from every page, as are elements whose
tag or class says that they aren't the article. Plain elements of an ``article`` or ``main``
are never judged by importance, so copies of one article on a host stay whole.

Pieces are compared whole, not word by word: on a large host, most words of an article also
stand in many others.

Null and empty pages have an empty text. Pages without a host form a site of their own.
Repeated rows are extracted alike. Columns of the input named like the result are overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import broadcast_if_small
from tessera.session import scratch_path, ship_package
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

IMPORTANT = 0.3  # least importance of a node that stays, from 0 to 1
UNSEEN_PAGES = 3  # each piece of content is taken to be missing on so many more pages: a few pages prove little
ROWS_AT_ONCE = 500

# HTML elements without an end tag, those that start a new block of text, and those closed by the next of their kind.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary
table tbody td tfoot th thead tr ul""".split())
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "select", "article", "main", "section", "div", "body"}

# Elements and class words that name parts of a page around the article.
NOT_TEXT = set("""aside audio button canvas datalist dialog footer form head iframe map math menu nav noscript object option script
search select style svg template textarea title video""".split())
NOT_ARTICLE = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer login menu nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies share
sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())

# Elements that hold text themselves: their ids are link targets and don't name a part of the page.
TEXT_BLOCKS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
WHOLE_PAGE = {"html", "body", "main"}
STATES = set("closed count disabled enabled has hidden no open with without".split())  # "no-sidebar" and "comments-open" name no part


class Place(NamedTuple):
    """Where an element stands in the tree of its site."""

    node: int = 0  # digest of the tags and classes from the root down
    apart: bool = False  # a tag or class from the root down says that it isn't part of an article
    article: bool = False  # in an ``article`` or ``main``
    plain: bool = False  # and without any class from there down

    def child(self, tag: str, marks: list[str]) -> Place:
        starts = tag in ("article", "main")
        apart = self.apart or tag in NOT_TEXT or tag == "header" and not self.article or any(_name_of_other_part(tag, m) for m in marks)
        return Place(_digest(f"{self.node}/{tag} {' '.join(marks)}"), apart, self.article or starts, starts or self.plain and not marks)


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _name_of_other_part(tag: str, mark: str) -> bool:
    """Whether a class or id names a part around the article; on the article itself, only as a whole name."""
    if tag in WHOLE_PAGE:
        return False
    words = set(re.split(r"[^a-z]+", mark))
    return mark in NOT_ARTICLE or tag != "article" and bool(NOT_ARTICLE & words) and not STATES & words


class Page(HTMLParser):
    """Text blocks of a page in order, each with the place of the element it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []  # open elements
        self.places = [Place()]  # the page's own, then that of each open element
        self.blocks: list[tuple[Place, list[str]]] = []
        self.looks: dict[int, set[str]] = {}
        self.fresh = True
        self.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html))  # a tag that a cut page breaks off in
        self.close()

    def _leave(self, depth: int) -> None:
        if any(tag in BLOCKS for tag in self.tags[depth:]):
            self.fresh = True
        del self.tags[depth:], self.places[depth + 1:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closed = CLOSED_BY_NEXT.get(tag, {"p"} if tag in BLOCKS else set())
        for depth in range(len(self.tags) - 1, -1, -1):
            if self.tags[depth] in closed:
                self._leave(depth)
                break
            if self.tags[depth] in CONTAINERS:
                break
        marks = [v for k, v in attrs if v and (k == "class" or k == "id" and tag not in TEXT_BLOCKS)]
        parent = self.places[-1]
        self.looks.setdefault(parent.node, set()).add(tag)
        if tag in BLOCKS:
            self.fresh = True
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.tags.append(tag)
            self.places.append(parent.child(tag, sorted(" ".join(marks).lower().split())))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.tags:
            self._leave(len(self.tags) - 1 - self.tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        at = self.places[-1]
        if self.fresh or not self.blocks:
            self.blocks.append((at, []))
            self.fresh = False
        elif self.blocks[-1][0] != at and data.strip() and not "".join(self.blocks[-1][1]).strip():
            self.blocks[-1] = (at, self.blocks[-1][1])
        self.blocks[-1][1].append(data)

    def texts(self) -> list[tuple[Place, str]]:
        """(place, text) of each block that has text and isn't named apart, white space made single."""
        return [(at, text) for at, parts in self.blocks if not at.apart and (text := " ".join("".join(parts).split()))]


def style_nodes(html: str) -> list[tuple[int, int, int]]:
    """(node, kind, value) of the nodes of a page that importance may decide on.

    ``value`` is the digest of the node's look (kind 0, once for each node) or of a piece of
    its content (kind 1, once for each piece). Beside an article, nothing needs a decision.
    """
    page = Page(html)
    texts = page.texts()
    if any(at.article for at, _ in texts):
        texts = [(at, text) for at, text in texts if at.article and not at.plain]
    looks = {(at.node, 0, _digest(" ".join(sorted(page.looks.get(at.node, ()))))) for at, _ in texts}
    return [*looks, *{(at.node, 1, _digest(text)) for at, text in texts}]


def main_text(html: str | None, dull: set[int]) -> str:
    """The blocks of a page outside its ``dull`` nodes and plainly named branches, one a line.

    If some of them stand in an ``article`` or ``main``, the others are left out. A page that
    would lose all its text to dull nodes, being a copy of its neighbours, keeps them.
    """
    blocks = Page(html or "").texts()
    kept = [(at, text) for at, text in blocks if at.node not in dull] or blocks
    article = [text for at, text in kept if at.article]
    return "\n".join(article or [text for _, text in kept])


def dull_nodes(pages: DataFrame) -> DataFrame:
    """(host, dull): nodes of low importance for each host, from rows of (host, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                hosts, htmls = (c.to_pylist() for c in whole.slice(start, ROWS_AT_ONCE).columns)
                rows = [(host, *node) for host, html in zip(hosts, htmls, strict=True) if html for node in style_nodes(html)]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "node", "kind", "value"])

    seen = pages.select("host", "html").mapInArrow(run, "host string, node long, kind int, value long")
    counts = seen.groupBy("host", "node", "kind", "value").agg(F.count("*").alias("n"))
    total = [F.sum(F.when(F.col("kind") == k, F.col("n"))) for k in (0, 1)]  # pages with the node, pieces of content on them
    spread = [F.sum(F.when(F.col("kind") == k, F.col("n") * F.log("n"))) for k in (0, 1)]
    most = F.log(total[0] + UNSEEN_PAGES)
    look = (F.log(total[0]) - spread[0] / total[0]) / most
    content = 1 - spread[1] / total[1] / most
    nodes = counts.groupBy("host", "node").agg(F.greatest(look, content).alias("importance"))
    return nodes.filter(F.col("importance") < IMPORTANT).groupBy("host").agg(F.collect_list("node").alias("dull"))


def extract_main_text(df: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``df`` with the main text of each page in ``text`` instead of its ``html``."""
    spark = df.sparkSession
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1)), F.lit(""))
    dull = write_table(dull_nodes(df.select(host.alias("host"), F.col(html).alias("html"))), scratch_path(spark, "dull-nodes"))
    rest = [c for c in df.columns if c != html and c.lower() != text.lower()]
    pages = df.select(*rest, F.col(html).alias("_html"), host.alias("_host")).join(
        broadcast_if_small(dull.select(F.col("host").alias("_host"), F.col("dull").alias("_dull"))), "_host", "left").select(*rest, "_html", "_dull")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                htmls, branches = batch.column(len(rest)).to_pylist(), batch.column(len(rest) + 1).to_pylist()
                texts = [main_text(h, set(b or ())) for h, b in zip(htmls, branches, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(texts, pa.string())], names=[*rest, text])

    return pages.mapInArrow(run, T.StructType([*df.select(*rest).schema.fields, T.StructField(text, T.StringType(), False)]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
