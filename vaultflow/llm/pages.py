"""Extract the main text of web pages with a wrapper learnt for each host.

The pages of a host come from a template.  Each page is read as a stream of tags and texts, in which every text has
a tag path.  The streams of a host are aligned on these paths, and each mismatch generalises the host's wrapper:

* a path that some pages lack is optional;
* a path that occurs several times under one parent is a repeated group;
* a text that differs between pages is a slot for data, and one that never does belongs to the template.

This is regular-expression inference without unions.  Aligning two wrappers adds and compares counts per path, so
Spark does it as an aggregation, in any order, and a host with a third of all pages needs no task of its own.

The main text lies in the deepest element that isn't optional or repeated and holds most of the host's slot text.
Extraction takes this element from each page and leaves out menus, forms, comments and the like by their tags and
names, and blocks that the wrapper knows as template text.

Defined cases: a null or empty page has an empty text; a page without the host's main element gives all text that
isn't left out; pages without a host share one wrapper; repeated rows are pages of their own.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultflow.llm.common import stored

#: Share of the slot text that the main element must hold.
MAIN_SHARE = 0.95
#: Pages from which a text that never changes counts as template text.
TEMPLATE_PAGES = 5
#: Elements nested deeper share the path of the one above.
MAX_DEPTH = 60

# Elements whose content is never part of an article.
_DROPPED = set("head nav header footer aside form button select menu dialog iframe noscript template object svg math canvas video audio".split())
# Words that mark such elements in a class, id or role.
_DROPPED_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
_BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that can hold a whole article.
_CONTAINER = r"^(body|main|article|section|div|td)\b"
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = {"html", "body", "main", "article"}
# A start tag on the left closes an open element on the right that it can't be inside of.
_CLOSES = {x: {"p"} for x in _BLOCKS} | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "body": {"head"}}
_BARRIERS = {"table", "ul", "ol", "dl", "article", "section", "div", "main", "aside", "blockquote", "body", "html"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*+)>|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """The label of an element in a path (tag and first name), and whether it is left out."""
    names = [x for found in _NAMES.findall(attributes) for x in "".join(found).lower().split()] if "=" in attributes else []
    label = tag + "".join("." + re.sub(r"\d+", "", x) for x in names[:1])
    if tag == "header" and in_article:
        return label, False
    marks = {part for x in names for part in (re.split(r"[-_]+", x)[0], re.split(r"[-_]+", x)[-1])}
    return label, tag in _DROPPED or (tag not in _MAIN and not marks.isdisjoint(_DROPPED_NAMES) and not marks & {"has", "with", "no"})


def read_page(page: str) -> Iterator[tuple[str, str | None, bool]]:
    """The stream of ``page``: (tag path, None, left out) where an element starts, (path, text, left out) for a block of text.

    Inline elements don't end a block.  Missing and stray end tags are dealt with as browsers do in the common cases.
    """
    stack: list[tuple[str, str, bool]] = []  # tag, path, left out
    text: list[str] = []
    block = lambda: " ".join(html.unescape("".join(text)).split())
    for token in _TOKEN.finditer(page):
        _, end, tag, attributes, data = token.groups()
        if data is not None:
            text.append(data)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _VOID:
            text.append(" " if tag in ("br", "hr", "img") else "")
            continue
        _, path, out = stack[-1] if stack else ("", "", False)
        keep, closes, is_block = len(stack), _CLOSES.get(tag, ()), tag in _BLOCKS or tag in ("html", "body", "head")
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == tag if end else stack[i][0] in closes:
                keep = i
            if (end and keep == i) or (not end and stack[i][0] in _BARRIERS) or (end and not is_block and stack[i][0] in _BLOCKS):
                break
        inner = stack[:keep]
        if not end:
            label, dropped = _element(tag, attributes, any(x[0] in ("article", "main") for x in inner))
            _, above, above_out = inner[-1] if inner else ("", "", False)
            inner.append((tag, f"{above}/{label}" if is_block and above.count("/") < MAX_DEPTH else above, above_out or dropped))
        if is_block or (inner[-1][2] if inner else False) != out:
            if whole := block():
                yield path, whole, out
            text.clear()
        stack = inner
        if is_block and not end:
            yield stack[-1][1], None, stack[-1][2]
    if whole := block():
        _, path, out = stack[-1] if stack else ("", "", False)
        yield path, whole, out


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))


def _page_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its tag paths: how often each occurs, and the length and checksum of its text."""
    names = ["host", "path", "times", "chars", "text"]
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = {"": [1, 0, 0]}
            for path, text, out in read_page(page.as_py() or ""):
                if not out:
                    at = found.setdefault(path, [0, 0, 0])
                    if text is None:
                        at[0] += 1
                    else:
                        at[1] += len(text)
                        at[2] = zlib.crc32(text.encode(errors="replace"), at[2])
            rows += [(host, path, *x) for path, x in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: ``host``, ``main`` (tag path of the main element) and ``template`` (paths of template text)."""
    streams = pages.select(_host().alias("host"), "html").mapInArrow(_page_paths, "host string, path string, times long, chars long, text long")
    aligned = stored(
        streams.groupBy("host", "path").agg(
            F.count("*").alias("pages"),
            (F.max("times") > 1).alias("repeated"),
            F.sum("chars").alias("chars"),
            (F.min("text") < F.max("text")).alias("slot"),
        ),
        "wrappers",
    )
    hosts = aligned.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("slot").alias("varies"))
    paths = aligned.join(hosts, "host").withColumn("data", F.col("slot") | ~F.col("varies") | F.col("repeated"))
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    held = paths.where("data AND chars > 0").select("host", "chars", F.explode(above).alias("path")).groupBy("host", "path").agg(F.sum("chars").alias("held"))
    total = held.where("path = ''").select("host", F.col("held").alias("total"))
    last, depth = F.element_at(steps, -1), F.size(steps)
    single = ~F.col("repeated") & (2 * F.col("pages") > F.col("all_pages")) & last.rlike(_CONTAINER) & ~F.col("path").rlike(r"/article[^/]*/")
    mains = paths.where(single).join(held, ["host", "path"]).join(total, "host").where(F.col("held") >= MAIN_SHARE * F.col("total"))
    mains = mains.groupBy("host").agg(F.max_by("path", F.struct(depth, "path")).alias("main"))
    fixed = ~F.col("data") & (F.col("chars") > 0) & (F.col("pages") >= TEMPLATE_PAGES) & last.rlike(_CONTAINER)
    return paths.groupBy("host").agg(F.collect_set(F.when(fixed, F.col("path"))).alias("template")).join(mains, "host", "left")


@F.pandas_udf(StringType())
def _main_text(page: pd.Series, main: pd.Series, template: pd.Series) -> pd.Series:
    texts = []
    for source, inside, fixed in zip(page, main, template, strict=True):
        found = [(path + "/", text) for path, text, out in read_page(source or "") if text and not out]
        known = {f"{x}/" for x in fixed} if fixed is not None else ()
        own = [text for path, text in found if path.startswith(f"{inside or ''}/") and path not in known]
        texts.append("\n".join(own or [text for _, text in found]))
    return pd.Series(texts, dtype=object)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page: its blocks, one per line."""
    wrappers = stored(host_wrappers(pages).withColumnRenamed("host", "of_host"), "hosts")
    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, F.col("host") == F.col("of_host"), "left")
    return rows.select("page_id", "url", _main_text("html", "main", "template").alias("text"))
