"""Extract the main text of web pages.

Markup says a lot: navigation, footers, forms, adverts and comments are marked
as such, and many pages declare their article.  Boilerplate without such marks
looks like any other text except that it recurs.  So the token streams of each
host's pages are laid end to end and a suffix array puts their suffixes in
order.  Neighbours in it that begin with the same ``RUN`` tokens or more share a
run, and a run on many distinct pages is boilerplate: it is removed, and the
unique runs between are kept.  Text that a page declares to be its article
counts as boilerplate only if nearly all articles of the host have it.

Pages of a large host are dealt by their hash to several arrays of bounded size,
so no task holds a whole host.  A run on a given share of its pages is on that
share in at least one array, so what an array finds is counted in all pages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.decontamination import broadcast_if_small
from feedloom.llm.texts import map_texts
from feedloom.llm.url_lists import normal_url
from feedloom.session import fresh_dir, ship_package

# Tokens in the shortest run that counts as boilerplate.
RUN = 10

# On how many distinct pages of a host, and on what share of them, a run must stand to be boilerplate:
# in pages that declare no article, and in declared articles.
COMMON, COMMON_IN_ARTICLES = (2, 0.25), (10, 0.9)

# Characters in a suffix array, about.
ARRAY_CHARS = 4_000_000

# A comment, a declaration, an element whose content is no markup, or a tag with its attributes.  A quote
# opens a value only after an equals sign.
ATTRIBUTES = r"""((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>"
    r"|<(script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*+)" + ATTRIBUTES,
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

# Elements whose text is never main text, and those that declare the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "svg", "noscript", "template", "select", "button"}
ARTICLE = {"article", "main"}

# Words in a class, id or role that mark an element as not part of the article.
MARKED = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|navigation|nav|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice"
    r"|comments?|disqus|newsletter|subscribe|signup|share|sharing|popup|modal"
    r"|(?:social|related)[-_ ]?(?:media|shar\w*|buttons?|icons?|links?|bar|posts?|articles?|stories|content|reading|news|items?|widget|list))(?![a-z])",
    re.I,
)
# Around an article these words alone mark one too; within it they may name its subject.
MARKED_OUTSIDE = re.compile(r"(?<![a-z])(?:social|related)(?![a-z])", re.I)
UNSEEN = re.compile(r"display\s*:\s*none", re.I)

# Elements that stand inside a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup svg button select time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

# Elements whose end tag is often left out: what a new one ends, and where the search for it stops.
CELLS, LISTS = {"td", "th", "caption", "table"}, {"ul", "ol", "menu", "dl"}
ENDS = {
    "li": ({"li"}, LISTS | CELLS),
    "dt": ({"dt", "dd"}, LISTS | CELLS),
    "dd": ({"dt", "dd"}, LISTS | CELLS),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
ROWS = {"td", "th", "tr", "caption", "thead", "tbody", "tfoot"}
DEEPEST_LINE = 100  # open inline elements that an end tag looks through


def is_marked(attributes: str, in_article: bool) -> bool:
    """Whether attributes say that an element is hidden or no part of the article."""
    if not attributes or attributes.isspace():
        return False
    given = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
    names = " ".join(given.get(a, "") for a in ("class", "id", "role"))
    return bool("hidden" in given or MARKED.search(names) or not in_article and MARKED_OUTSIDE.search(names) or UNSEEN.search(given.get("style", "")))


def blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page declares its article, and the text blocks of the article, or else of the page."""
    inside: list[tuple[str, bool, bool]] = []  # open elements: name, and whether an aside or the article held them
    found: list[tuple[bool, str]] = []
    line: list[str] = []
    aside = article = declared = False

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            found.append((article, text))
        line.clear()

    def close(names: set[str], stops: set[str] | None) -> None:
        """End the innermost open element of ``names``, and all within it; None stops at any block."""
        nonlocal aside, article
        for at in range(len(inside) - 1, -1, -1):
            name = inside[at][0]
            if name in names:
                _, aside, article = inside[at]
                del inside[at:]
                return
            if name not in INLINE if stops is None else name in stops:
                return
            if stops is None and len(inside) - at > DEEPEST_LINE:
                return

    at = 0
    for tag in MARKUP.finditer(html):
        if not aside:
            line.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in ("br", "hr", "img", "wbr"):
            line.append(" " if name == "br" else "")
        if not name:
            continue
        if name not in INLINE and not aside:
            end_block()
        if tag[2]:
            close({name}, None if name == "p" or name in INLINE - ASIDE else ENDS[name][1] if name in ENDS else {"table"} if name in ROWS else CELLS - {name})
            continue
        if name not in INLINE:
            close({"p"}, None)
        if name in ENDS:
            close(*ENDS[name])
        if name in VOID or tag[4].endswith("/"):
            continue
        inside.append((name, aside, article))
        outer_header = name == "header" and not article
        aside = aside or name in ASIDE or outer_header or name not in ("html", "body") and is_marked(tag[4], article)
        if name in ARTICLE and not aside:
            article = declared = True
    if not aside:
        line.append(html[at:])
    end_block()
    return declared, [text for own, text in found if own or not declared]


def _parse(texts: list[str | None]) -> list:
    parsed = [blocks(t or "") for t in texts]
    return [[declared for declared, _ in parsed], ["\n\n".join(found) for _, found in parsed]]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The places in ``symbols`` in the order of the suffixes that begin there; the last symbol must be unique."""
    rank = np.searchsorted(np.sort(symbols), symbols)  # how many suffixes are smaller, by their first ``depth`` symbols
    tied, depth = np.arange(len(symbols)), 1
    while len(tied := tied[np.bincount(rank[tied])[rank[tied]] > 1]):
        tied = tied[np.lexsort((rank[tied + depth], rank[tied]))]
        before, after, at = rank[tied], rank[tied + depth], np.arange(len(tied))
        starts = np.diff(before, prepend=-1) != 0
        group = np.maximum.accumulate(np.where(starts, at, 0))
        part = np.maximum.accumulate(np.where(starts | (np.diff(after, prepend=-1) != 0), at, 0))
        rank[tied] = before + part - group
        depth *= 2
    return np.argsort(rank)


def common_runs(texts: list[str], fewest: int) -> list[list[int]]:
    """For each text the tokens at which a run of ``RUN`` tokens begins that ``fewest`` texts or more have."""
    tokens = [t.split() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in tokens])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    # Each text ends with a symbol of its own, so no run goes on into the next text.
    symbols = np.empty(len(owner), np.int64)
    last = np.zeros(len(owner), bool)
    last[ends - 1] = True
    symbols[~last] = pd.factorize(np.array([w for t in tokens for w in t], object))[0]
    symbols[last] = len(owner) + np.arange(len(texts))

    order = suffix_array(symbols)
    padded = np.append(symbols, np.full(RUN, -1))
    shared = np.ones(len(order) - 1, bool)  # whether neighbours in the array begin with the same run
    for k in range(RUN):
        shared &= padded[order[1:] + k] == padded[order[:-1] + k]
    interval = np.append(0, np.cumsum(~shared))
    found_on = np.bincount(np.unique(interval * len(texts) + owner[order]) // len(texts))
    starts = np.sort(order[found_on[interval] >= fewest])
    starts = starts[starts + RUN < ends[owner[starts]]]
    places = starts - np.append(0, ends)[owner[starts]]
    return [part.tolist() for part in np.split(places, np.searchsorted(owner[starts], np.arange(1, len(texts))))]


def _windows(text: str, places: list[int] | None = None) -> list[int]:
    """Hashes of the runs that begin at ``places``, or at every token that ``RUN`` - 1 others follow."""
    from xxhash import xxh64_intdigest

    tokens = text.split()
    places = range(len(tokens) - RUN + 1) if places is None else places
    return [xxh64_intdigest(" ".join(tokens[i : i + RUN])) - 2**63 for i in places]


def _search_array(pages: pa.Table) -> pa.Table:
    """The boilerplate of a host with one array: (page, places) where runs begin; else hashes of the runs to count in all pages."""
    host, declared, arrays = (pages[c][0].as_py() for c in ("host", "declared", "arrays"))
    packed = dict(zip(pages["page"].to_pylist(), pages["packed"].to_pylist(), strict=True))
    fewest, share = COMMON_IN_ARTICLES if declared else COMMON
    least = int(np.ceil(share * len(packed)))
    found: list[tuple] = []
    if arrays > 1 or len(packed) >= fewest:
        texts = [zlib.decompress(text).decode() for text in packed.values()]
        places = common_runs(texts, least if arrays > 1 else max(fewest, least))
        if arrays > 1:
            windows = {w for text, at in zip(texts, places, strict=True) for w in _windows(text, at)}
            found = [(None, None, list(windows))]
        else:
            found = [(page, at, None) for page, at in zip(packed, places, strict=True) if at]
    page, places, windows = zip(*found, strict=True) if found else ((), (), ())
    return pa.table(
        {
            "host": pa.array([host] * len(found), pa.string()),
            "declared": pa.array([declared] * len(found), pa.bool_()),
            "page": pa.array(page, pa.int64()),
            "places": pa.array(places, pa.list_(pa.int32())),
            "windows": pa.array(windows, pa.list_(pa.int64())),
        }
    )


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, declared, page, place, window): where pages have the runs whose hashes are sought on their host."""
    for batch in batches:
        for host, declared, page, text, sought in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sought = set(sought)
            found = [(i, w) for i, w in enumerate(_windows(text)) if w in sought]
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([host] * n, pa.string()),
                    pa.array([declared] * n, pa.bool_()),
                    pa.array([page] * n, pa.int64()),
                    pa.array([i for i, _ in found], pa.int32()),
                    pa.array([w for _, w in found], pa.int64()),
                ],
                names=["host", "declared", "page", "place", "window"],
            )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their texts compressed for the way to their array.

    Of rows with the same host and page in this task only the first goes on, so few copies of a page meet there.
    """
    seen = set()
    for batch in batches:
        new = []
        for page in zip(*(batch.column(c).to_pylist() for c in ("host", "declared", "page")), strict=True):
            new.append(page not in seen)
            seen.add(page)
        batch = batch.filter(pa.array(new, pa.bool_()))
        texts = [zlib.compress(t.encode(), 1) for t in batch.column("text").to_pylist()]
        kept = ["host", "declared", "page"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.binary())], names=[*kept, "packed"])


def without_runs(text: str, places: list[int] | None, declared: bool) -> str:
    """``text`` without the runs that begin at ``places``."""
    covered = {i + k for i in places or () for k in range(RUN)}
    # An article that is mostly the same as others is a version of them, not a frame around a text.
    if not covered or declared and 2 * len(covered) > len(text.split()):
        return text
    kept, at = [], 0
    for block in text.split("\n\n"):
        tokens = block.split(" ")
        kept.append(" ".join(t for i, t in enumerate(tokens, at) if i not in covered))
        at += len(tokens)
    return "\n\n".join(k for k in kept if k)


def _keep_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [without_runs(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "places", "declared")), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], names=["key", "url", "text"])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars) of every page; blocks are joined by an empty line.

    A null or empty page, or one without main text, has an empty text.  Pages
    with the same blocks count as one page, so that copies of an article do not
    make boilerplate of each other.  A null URL is a host of its own.  Repeated
    rows each get their row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    folder = fresh_dir(pages.sparkSession, "pages")
    source = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    host = F.coalesce(F.substring_index(normal_url(F.col("url")), "/", 1), F.lit(""))
    parsed = map_texts(source, "html", "declared boolean, text string", lambda: _parse)
    # Read by every step below, and smaller than the markup: parsed once and written.
    parsed = _stored(parsed.withColumns({"host": host, "page": F.xxhash64("text"), "n_chars": F.char_length("text")}), f"{folder}/parsed")

    filled = parsed.where("n_chars > 0")
    distinct = filled.groupBy("host", "declared", "page").agg(F.max("n_chars").alias("n"))
    sizes = distinct.groupBy("host", "declared").agg(F.sum("n").alias("n"), F.count("*").alias("pages"))
    fewest, share = (F.when(F.col("declared"), F.lit(a)).otherwise(F.lit(b)) for a, b in zip(COMMON_IN_ARTICLES, COMMON, strict=True))
    least = F.greatest(fewest, F.ceil(share * F.col("pages"))).alias("least")
    # Hosts that fill more than one array are few, whatever the number of hosts.
    large = sizes.where(F.col("n") > ARRAY_CHARS).select("host", "declared", F.ceil(F.col("n") / ARRAY_CHARS).alias("arrays"), least)
    large = F.broadcast(_stored(large, f"{folder}/large"))
    packed = filled.select("host", "declared", "page", "text").mapInArrow(_packed, "host string, declared boolean, page long, packed binary")
    dealt = packed.join(large, ["host", "declared"], "left").withColumn("arrays", F.coalesce("arrays", F.lit(1)))
    found = dealt.withColumn("array", F.pmod("page", "arrays")).groupBy("host", "declared", "array").applyInArrow(
        _search_array, "host string, declared boolean, page long, places array<int>, windows array<long>"
    )
    found = _stored(found, f"{folder}/found")

    sought = found.select("host", "declared", F.explode("windows").alias("w")).groupBy("host", "declared").agg(F.collect_set("w").alias("windows"))
    hits = filled.select("host", "declared", "page", "text").join(F.broadcast(sought), ["host", "declared"]).mapInArrow(
        _find_windows, "host string, declared boolean, page long, place int, window long"
    )
    hits = _stored(hits, f"{folder}/hits")
    counts = hits.groupBy("host", "declared", "window").agg(F.count_distinct("page").alias("n")).join(large, ["host", "declared"])
    common = counts.where("n >= least").select("host", "declared", "window")
    places = hits.join(common, ["host", "declared", "window"]).groupBy("host", "declared", "page").agg(F.collect_set("place").alias("places"))
    runs = found.where("windows is null").select("host", "declared", "page", "places").unionByName(places)
    runs = broadcast_if_small(_stored(runs, f"{folder}/runs"))
    marked = parsed.join(runs, ["host", "declared", "page"], "left").select("key", "url", "text", "places", "declared")
    kind = {c: source.schema[c].dataType.simpleString() for c in ("key", "url")}
    kept = marked.mapInArrow(_keep_unique, f"key {kind['key']}, url {kind['url']}, text string")
    return kept.select(F.col("key").alias(key), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"))
