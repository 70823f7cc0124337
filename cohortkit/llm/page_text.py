"""Main text of web pages: markup says what it can, repetition across a host's pages the rest."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import flat_text, mix, per_batch, windows, word_hashes, words
from cohortkit.llm.url_rules import host_and_path
from cohortkit.session import new_work_dir

# A run of this many words on two pages of a host is boilerplate.
RUN_WORDS = 8

# A page of which repeated runs take more than this share is another version of some page, such
# as its print version, and keeps its text.
VERSION_SHARE = 0.95

# A host with more pages or more bytes of markup is split into parts of about this size. Its
# repeated runs are counted over all parts first, so the split changes the work, never the result.
HOST_PAGES = 2000
HOST_BYTES = 16 << 20

# Words outside the main text that one suffix array covers in a part of a split host.
STREAM_WORDS = 1_000_000

MAIN, OPEN, BESIDE = 0, 1, 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|object|select|button|textarea|title)\b"
    r".*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_MAIN_TAGS = {"article", "main"}
_BESIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font",
                "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong",
                "sub", "sup", "time", "tt", "u", "var", "wbr"}
_NEVER_CLOSED = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                 "source", "track", "wbr"}
_PAGE_TAGS = {"html", "head", "body"}

# Start tags that end an open paragraph.
_ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
                   "div", "dl", "dd", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1",
                   "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav",
                   "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
# Elements that end an open one of their kind, unless it is outside the list or table they are in.
_KINDS = {tag: (kind, around) for kind, around in [
    ({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"table"}), ({"caption", "thead", "tbody", "tfoot"}, {"table"}), ({"a"}, {"table"}),
    ({"h1", "h2", "h3", "h4", "h5", "h6"}, {"table"})] for tag in kind}

_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_BESIDE_WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disclaimer|"
    r"footer|masthead|menu|modal|nav[a-z]*|newsletter|notice|popup|promo[a-z]*|related|share|sidebar|"
    r"social|sponsor[a-z]*|subscribe|widget)")
_PLAIN_WORD = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|global|icons?|inner|item|left|"
    r"links?|list|main|page|posts?|primary|right|secondary|section|site|slot|top|unit|wrap|wrapper|\d+)")
# A whole name made of such words: "cookie-notice" or "site-footer", not "has-sidebar".
_BESIDE_NAMES = re.compile(
    rf"(?:^|[\s\"'])(?:{_PLAIN_WORD}[_-]+)*{_BESIDE_WORD}(?:[_-]+(?:{_BESIDE_WORD}|{_PLAIN_WORD}))*"
    r"(?=$|[\s\"'])", re.IGNORECASE)


def _inside(tag: str, attributes: str, around: tuple[int, bool]) -> tuple[int, bool]:
    """The role of an element's text, and whether an article in it would be the page's own.

    Names only hint at a role: layout wrappers carry them too. So an article or main element
    in a named element or a form is main text again, unless its own name says otherwise or
    it lies within another article, as comments and teasers do.
    """
    role, own = around
    named = "=" in attributes and any(map(_BESIDE_NAMES.search, _NAMED.findall(attributes)))
    if tag in _MAIN_TAGS:
        return around if role == BESIDE and (named or not own) else (MAIN, own and tag == "main")
    if tag in _BESIDE_TAGS or tag == "header" and role != MAIN:
        return BESIDE, own and tag == "form"
    return (BESIDE, own) if named else around


def page_blocks(source: str) -> list[tuple[int, str]]:
    """The visible text of a page in order, cut where its role changes.

    ``MAIN`` is text inside an article or main element, ``BESIDE`` that of menus, page headers,
    footers, sidebars, notices, adverts, forms and comments, ``OPEN`` all other. Elements may
    lack their end tag: paragraphs, list items, table cells and the like end at the next of
    their kind, and all elements with the one around them. Only an article or main element
    that holds main text goes on to its own end tag, whatever else is closed in it.
    """
    blocks: list[tuple[int, list[str]]] = []
    opened: list[tuple[str, str, tuple[int, bool]]] = []
    number: Counter[str] = Counter()
    place = 0

    def state() -> tuple[int, bool]:
        return opened[-1][2] if opened else (OPEN, True)

    def add(text: str) -> None:
        role = state()[0]
        if not blocks or blocks[-1][0] != role:
            blocks.append((role, []))
        blocks[-1][1].append(text)

    def start(tag: str, attributes: str) -> None:
        opened.append((tag, attributes, _inside(tag, attributes, state())))
        number[tag] += 1

    def end(tags: set[str], around: set[str] = frozenset()) -> None:
        if not any(number[tag] for tag in tags):
            return
        for k in range(len(opened) - 1, -1, -1):
            tag, _, (role, _) = opened[k]
            if tag in tags:
                ended = opened[k:]
                del opened[k:]
                number.subtract(one[0] for one in ended)
                # Inline elements and forms may end while elements begun in them go on.
                for later in ended[1:] if tag in _INLINE_TAGS or tag == "form" else []:
                    start(*later[:2])
                return
            if tag in around or tag in _MAIN_TAGS and role == MAIN and not tags & _MAIN_TAGS:
                return

    for mark in _MARKUP.finditer(source):
        if mark.start() > place:
            add(html.unescape(source[place:mark.start()]))
        place = mark.end()
        closing, tag, attributes = mark.group(2), (mark.group(3) or "").lower(), mark.group(4)
        if tag and tag not in _INLINE_TAGS:
            add(" ")
        if not closing and tag in _ENDS_PARAGRAPH:
            end({"p"})
        if not tag or tag in _NEVER_CLOSED or tag in _PAGE_TAGS or attributes.endswith("/"):
            continue
        if closing:
            end({tag})
        else:
            if tag in _KINDS:
                end(*_KINDS[tag])
            start(tag, attributes)
    if place < len(source):
        add(html.unescape(source[place:]))
    texts = [(role, " ".join("".join(parts).split())) for role, parts in blocks]
    return [(role, text) for role, text in texts if text]


def repeated_words(stream: np.ndarray, page: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which words of a stream lie in a run of ``RUN_WORDS`` that unlike pages share.

    ``stream`` holds the words' hashes, page after page, and ``content`` a number for each
    word that is the same on pages with equal words. Suffixes are sorted by their first
    one, two, four and more words; suffixes that agree on ``RUN_WORDS`` then stand together.
    """
    covered = np.zeros(len(stream), bool)
    count = len(stream) - RUN_WORDS + 1
    if count < 2:
        return covered
    rank = np.unique(stream, return_inverse=True)[1]
    length = 1
    while length < RUN_WORDS:
        step = min(length, RUN_WORDS - length)
        rank = np.unique(rank[:-step] * np.int64(len(stream) + 1) + rank[step:],
                         return_inverse=True)[1]
        length += step
    whole = np.flatnonzero(page[:count] == page[RUN_WORDS - 1:])
    order = whole[np.lexsort((content[whole], rank[whole]))]
    same = rank[order][1:] == rank[order][:-1]
    fresh = np.append(True, ~same)
    group = np.cumsum(fresh) - 1
    several = np.bincount(group[1:], same & (content[order][1:] != content[order][:-1]),
                          minlength=len(order) and group[-1] + 1) > 0
    return _covered(order[several[group]], len(stream))


def _covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` words lie in a run that begins at one of ``starts``."""
    edges = np.zeros(length + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + RUN_WORDS, 1)
    return np.cumsum(edges[:-1]) > 0


def _outside(pages: list[tuple[list[int], list[str]]]
             ) -> tuple[list[tuple[int, int, str]], np.ndarray, np.ndarray, np.ndarray]:
    """Texts outside main text with their page and block, the first word of each, and for all
    their words the hash and the page."""
    outside = [(k, b, text) for k, (roles, texts) in enumerate(pages)
               for b, (role, text) in enumerate(zip(roles, texts)) if role != MAIN]
    data, offsets = flat_text(pa.array([text for _, _, text in outside], pa.string()))
    starts, ends, first = words(data, offsets)
    page = np.repeat(np.array([k for k, _, _ in outside], np.int64), np.diff(first))
    return outside, first, word_hashes(data, starts, ends), page


def _contents(stream: np.ndarray, page: np.ndarray) -> np.ndarray:
    """For each word, a hash of all words of its page."""
    if not len(stream):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, page[1:] != page[:-1]))
    place = np.arange(len(stream)) - np.repeat(first, np.diff(np.append(first, len(stream))))
    whole = np.add.reduceat(mix(stream + mix(place.astype(np.uint64) + np.uint64(1))), first)
    return np.repeat(whole, np.diff(np.append(first, len(stream)))).view(np.int64)


def _page_runs(stream: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``RUN_WORDS`` within a page, and the run's first word."""
    runs = windows(stream, RUN_WORDS)
    whole = np.flatnonzero(page[:len(runs)] == page[len(page) - len(runs):])
    return runs[whole].view(np.int64), whole


def _cleaned(pages: list[tuple[list[int], list[str]]], repeats: np.ndarray) -> list[tuple[str, int]]:
    """The main text of each page of one host, and the number of its repeated words.

    ``repeats`` holds hashes of runs that are known to be on several pages of the host.
    """
    outside, first, stream, page = _outside(pages)
    covered = repeated_words(stream, page, _contents(stream, page))
    if len(repeats):
        runs, starts = _page_runs(stream, page)
        covered |= _covered(starts[np.isin(runs, repeats)], len(stream))
    repeated, sizes = (np.bincount(own, minlength=len(pages)) for own in (page[covered], page))
    version = repeated > VERSION_SHARE * sizes
    covered &= ~version[page]
    repeated[version] = 0
    unique = {(k, b): b" ".join(w for w, again in zip(text.encode().split(), covered[i:j])
                                if not again).decode()
              for (k, b, text), i, j in zip(outside, first, first[1:]) if pages[k][0][b] == OPEN}
    found = []
    for k, (roles, texts) in enumerate(pages):
        chosen = ([text for role, text in zip(roles, texts) if role == MAIN] if MAIN in roles
                  else [unique[k, b] for b, role in enumerate(roles) if role == OPEN])
        found.append((" ".join(filter(None, chosen)), int(repeated[k])))
    return found


def _parsed(batch: pa.RecordBatch) -> list[tuple[list[int], list[str]]]:
    """The roles and the texts of each page's blocks."""
    found = [page_blocks(source or "") for source in batch.column("html").to_pylist()]
    return [([role for role, _ in blocks], [text for _, text in blocks]) for blocks in found]


def _repeats(pages: DataFrame) -> DataFrame:
    """For each part of the hosts in ``pages``, its runs that unlike pages of the host share.

    Returns ``part, repeats``, the runs as hashes. Only those outside main text count.
    """
    def runs_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, stream, page = _outside(_parsed(batch))
        runs, starts = _page_runs(stream, page)
        order = np.lexsort((runs, page[starts]))
        runs, page, content = runs[order], page[starts][order], _contents(stream, page)[starts][order]
        fresh = np.append(True, (runs[1:] != runs[:-1]) | (page[1:] != page[:-1]))[:len(runs)]
        rows = pa.array(page[fresh])
        return pa.record_batch([batch.column("host_key").take(rows), batch.column("part").take(rows),
                                pa.array(runs[fresh]), pa.array(content[fresh])],
                               ["host_key", "part", "run", "content"])

    return (pages.select(F.xxhash64("host").alias("host_key"), "part", "html")
            .mapInArrow(per_batch(runs_of, "html"), "host_key long, part long, run long, content long")
            .groupBy("host_key", "run").agg((F.min("content") < F.max("content")).alias("shared"),
                                            F.collect_set("part").alias("parts"))
            .where("shared").select("run", F.explode("parts").alias("part"))
            .groupBy("part").agg(F.collect_list("run").alias("repeats")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, white space reduced to single spaces.

    Markup settles what it can (``page_blocks``): text in an article or main element is the
    main text. On pages without one it is the text outside menus, footers and the like, less
    every run of words that other pages of the host repeat. Pages with equal words, such as
    mirrors and repeated rows, count as one page there, and a page that consists almost wholly
    of repeated runs keeps them: it is a version of another one. For that each host's pages are
    brought together, and a suffix array over the words outside main text finds the runs. A
    large host is split into parts, which also get the runs that they share with other parts.
    A null page has no text. Returns ``page_id, url, text, n_chars, n_repeated``, one row per
    page row; ``n_repeated`` counts the repeated words found outside main text.
    """
    url = F.col("url").cast("string")
    source = pages.select(F.col("page_id").cast("long"), url.alias("url"), F.col("html").cast("string"),
                          F.coalesce(host_and_path(url)[0], F.lit("")).alias("host"))
    large = (source.groupBy("host")
             .agg(F.greatest(F.ceil(F.count("*") / HOST_PAGES),
                             F.ceil(F.sum(F.octet_length("html")) / HOST_BYTES)).alias("parts"))
             .where("parts > 1"))
    # Written, so that Spark knows the list's size: it is sent to all tasks only if it is short.
    table = new_work_dir(pages.sparkSession, "large-hosts")
    large.write.parquet(table)
    large = pages.sparkSession.read.parquet(table)
    part = F.xxhash64("host", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        roles, texts = zip(*_parsed(batch))
        return pa.record_batch([batch.column("page_id"), batch.column("url"), batch.column("part"),
                                pa.array(roles, pa.list_(pa.int32())),
                                pa.array(texts, pa.list_(pa.string()))],
                               ["page_id", "url", "part", "roles", "texts"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, size, repeats = [], None, 0, np.zeros(0, np.int64)
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(6))):
                if held and (row[2] != part or len(repeats) and size > STREAM_WORDS):
                    yield result(held, repeats)
                    held, size = [], 0
                if row[2] != part:
                    part, repeats = row[2], np.array(row[5] or [], np.int64)
                if row[5] is None:
                    held.append(row)
                    size += sum(t.count(" ") + 1 for r, t in zip(row[3], row[4]) if r != MAIN)
        if held:
            yield result(held, repeats)

    def result(held: list[tuple], repeats: np.ndarray) -> pa.RecordBatch:
        texts = _cleaned([row[3:5] for row in held], repeats)
        return pa.record_batch(
            [pa.array([row[0] for row in held], pa.int64()),
             pa.array([row[1] for row in held], pa.string()),
             pa.array([text for text, _ in texts], pa.string()),
             pa.array([len(text) for text, _ in texts], pa.int64()),
             pa.array([number for _, number in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars", "n_repeated"])

    repeats = _repeats(source.join(large, "host").withColumn("part", part))
    return (source.join(large, "host", "left").select("page_id", "url", part.alias("part"), "html")
            .mapInArrow(per_batch(split, "html"), "page_id long, url string, part long, "
                        "roles array<int>, texts array<string>")
            .unionByName(repeats, allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", F.col("repeats").isNull())
            .mapInArrow(clean, "page_id long, url string, text string, n_chars long, n_repeated long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
