"""Main text of web pages, by the template that the pages of a host share.

The template is deduced as in ExAlg. A token is an element, named by its path in
the page, or a text at its path. Tokens of a host that occur equally often in
every page make an equivalence class; classes that reach half of the pages and
hold an element belong to the template. Paths nest the classes into each other,
and what lies between their elements are the slots that pages fill.

Which slots hold the main text is decided once per host, from the roles that
their elements name and from how much own text and how many links they hold over
all pages. Each page then yields what its kept slots contain.

Occurrence vectors are as long as a host has pages, so Spark compares sums of
one hash per page and count instead. These add up in any order, and a host with
a third of all pages is summed up before it is shuffled.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut_lineage, read_table
from .html_blocks import Run, read_page

#: A host with at least one in so many pages gets its template by broadcast, so
#: there are never more such hosts than this.
LARGE_HOSTS = 10_000
#: Texts count as part of the template in hosts with at least so many pages.
FEW_PAGES = 4

#: Elements that never hold main text, and words that mark others as such.
OTHER_ELEMENTS = frozenset(
    "aside button dialog fieldset footer form head iframe input menu nav noscript object option select svg template textarea title".split()
)
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that wrap a page; their classes say what it has, not what they are.
WRAPPERS = ("html", "body", "main", "article")
MAIN_MARKS = (("article", "articlebody"), ("main",))

TOKENS = "host string, path string, text long, pages long, v1 long, v2 long, chars long, links long"


@lru_cache(maxsize=100_000)
def is_other(path: str) -> bool:
    """Whether an element on the path marks its content as not main text. A page
    header is none, unlike the header of an article."""
    in_article = False
    for label in path.split("/")[1:]:
        name, *marks = label.split(".")
        words = {w for m in marks for w in re.split(r"[^a-z]+", m)}
        comment = name == "article" and words & {"comment", "comments", "reply"}
        if name in OTHER_ELEMENTS or comment or (name not in WRAPPERS and words & OTHER_WORDS):
            return True
        in_article = in_article or name in ("article", "main")
        if name == "header" and not in_article:
            return True
    return False


def _marked(path: str, marks: tuple[str, ...]) -> bool:
    return any(word in marks for label in path.split("/") for word in label.split("."))


def main_slots(slots: Iterable[tuple[str, int, int]]) -> set[str]:
    """The paths that hold main text, of (path, characters, characters in links).

    If elements are marked as article or main, it is all that lies in them.
    Otherwise it is where most text is no link, and whatever wraps that.
    """
    allowed = [s for s in slots if not is_other(s[0])]
    for marks in MAIN_MARKS:
        marked = [s for s in allowed if _marked(s[0], marks)]
        if any(chars for _, chars, _ in marked):
            return {path for path, _, _ in marked}
    texts = [path for path, chars, links in allowed if chars > 2 * links]
    return {path for path, _, _ in allowed if any(t == path or t.startswith(path + "/") for t in texts)}


def text_key(text: str) -> int:
    """Names a text at its path; never 0, which stands for the element itself."""
    return (xxhash.xxh3_64_intdigest(text) >> 1) | 1


def page_tokens(page: str) -> tuple[dict[str, int], dict[tuple[str, int], int], dict[str, list[int]]]:
    """How often each element and each text occurs; characters and characters in
    links of the text that stands directly in an element."""
    elements: dict[str, int] = defaultdict(int)
    texts: dict[tuple[str, int], int] = defaultdict(int)
    sizes: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    paths, runs = read_page(page)
    elements[""] = 1
    for path in paths:
        elements[path] += 1
    for run in runs:
        text = " ".join(run.text.split())
        if text:
            texts[run.path, text_key(text)] += 1
            sizes[run.path][0] += len(text)
            sizes[run.path][1] += len(text) * run.link
    return elements, texts, sizes


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and token: pages, the sums that stand for its occurrence vector,
    and sizes. The sums of two 30-bit hashes fit for eight billion pages."""
    for batch in batches:
        found: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0] * 5)
        for host, url, page in zip(batch["host"], batch["url"], batch["html"]):
            elements, texts, sizes = page_tokens(page)
            name = f"{url}\n{page}".encode("utf-8", "surrogatepass")
            seeds: dict[int, int] = {}
            tokens = [((path, 0), n) for path, n in elements.items()] + list(texts.items())
            for (path, text), n in tokens:
                if n not in seeds:
                    seeds[n] = xxhash.xxh3_64_intdigest(name, seed=n)
                entry = found[host, path, text]
                entry[0] += 1
                entry[1] += seeds[n] & 0x3FFFFFFF
                entry[2] += seeds[n] >> 34
                if not text and path in sizes:
                    entry[3] += sizes[path][0]
                    entry[4] += sizes[path][1]
        yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=[f.split()[0] for f in TOKENS.split(", ")])


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host: host, pages, slots (path, chars and chars in
    links of every element) and texts (hashes of the texts that
    belong to it). ``pages`` has host, url and html without nulls."""
    tokens = cut_lineage(
        pages.mapInPandas(_count_tokens, TOKENS)
        .groupBy("host", "path", "text")
        .agg(*[F.sum(c).alias(c) for c in ("pages", "v1", "v2", "chars", "links")])
    )
    hosts = tokens.where("path = '' AND text = 0").select("host", F.col("pages").alias("host_pages"))
    reach = (F.col("pages") * 2 >= F.col("host_pages")) & ((F.col("text") == 0) | (F.col("host_pages") >= FEW_PAGES))
    classes = (
        for_each_host(tokens, hosts, "host_pages")
        .where(reach)
        .groupBy("host", "host_pages", "pages", "v1", "v2")
        .agg(F.collect_list(F.struct("path", "text", "chars", "links")).alias("tokens"))
        .where(F.exists("tokens", lambda t: t["text"] == 0))
    )
    merged = classes.groupBy("host", F.col("host_pages").alias("pages")).agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    return merged.select(
        "host",
        "pages",
        F.filter("tokens", lambda t: t["text"] == 0).alias("slots"),
        F.transform(F.filter("tokens", lambda t: t["text"] != 0), lambda t: t["text"]).alias("texts"),
    )


def for_each_host(rows: DataFrame, hosts: DataFrame, pages: str) -> DataFrame:
    """``rows`` joined with the row of their host, without shuffling those of
    large hosts: at most ``LARGE_HOSTS`` can hold one in so many pages each."""
    total = hosts.agg(F.sum(pages)).first()[0] or 0
    large = F.broadcast(hosts.where(F.col(pages) * LARGE_HOSTS >= total))
    small = hosts.where(F.col(pages) * LARGE_HOSTS < total)
    rest = rows.join(large.select("host"), "host", "left_anti")
    return rows.join(large, "host").unionByName(rest.join(small, "host"))


def main_text(page: str, template: set[str], kept: set[str], texts: set[int]) -> str:
    """The blocks of the page in slots that are kept. An element that is not in
    the template belongs to the slot around it. A page that has nothing there is
    read by its own structure."""
    paths, runs = read_page(page)
    found = _blocks(runs, template, kept, texts)
    if not found:
        _, _, sizes = page_tokens(page)
        own = {path: sizes.get(path, (0, 0)) for path in paths}
        found = _blocks(runs, set(own), main_slots((p, *s) for p, s in own.items()), texts)
    return "\n".join(found)


def _blocks(runs: list[Run], template: set[str], kept: set[str], texts: set[int]) -> list[str]:
    slot_of: dict[str, bool] = {}
    blocks: dict[int, list[str]] = defaultdict(list)
    for run in runs:
        if run.path not in slot_of:
            slot = run.path
            while slot and slot not in template:
                slot = slot.rpartition("/")[0]
            slot_of[run.path] = slot in kept and not is_other(run.path)
        if slot_of[run.path]:
            blocks[run.block].append(run.text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    marked = any(_marked(path, marks) for path in kept for marks in MAIN_MARKS)
    return [b for b in joined if b and (marked or text_key(b) not in texts)]


@lru_cache(maxsize=LARGE_HOSTS)
def read_template(shape: str) -> tuple[set[str], set[str], set[int]]:
    """All slots, those kept, and the texts of a template in JSON."""
    template = json.loads(shape)
    slots = [(s["path"], s["chars"], s["links"]) for s in template["slots"]]
    return {path for path, _, _ in slots}, main_slots(slots), set(template["texts"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``: the main text of ``html``, its blocks
    joined by line ends.

    Headings and paragraphs stay, whole and in order; menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and comments go. Texts that all
    pages of a host repeat go, too, unless they lie in an element marked as the
    article. Null or empty html gives an empty text, and pages without a url
    count as one host. Repeated rows are treated alike, and other columns are
    carried along.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series, shape: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, *read_template(t)) for page, t in zip(html, shape)], dtype=object)

    address, page = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("url", "html"))
    host = F.lower(F.regexp_extract(address, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    given = F.struct(*[c for c in pages.columns if c != "text"])
    rows = pages.select(host.alias("host"), given.alias("given"), address.alias("url"), page.alias("html"))
    shapes = templates(rows.select("host", "url", "html")).select("host", "pages", F.to_json(F.struct("slots", "texts")).alias("shape"))
    return for_each_host(rows, cut_lineage(shapes), "pages").select("given.*", extracted("html", "shape").alias("text"))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the corpus."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
