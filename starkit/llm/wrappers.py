"""Main text of web pages, by wrappers inferred from all pages of a host.

A page is read as a stream of text slots, each named by the elements around it.  The streams of a
host's pages are aligned one after another into one expression without alternatives: slots that
follow one another again become repeated groups, slots that some pages lack become optional, and
text that differs between pages becomes variable.  Elements are named by their tag and only those
class names and ids that most of the host's pages have.  The wrapper shows which element of the host's
pages holds the articles, which parts that look like boilerplate really are, and which boxes never
vary; every page is then cut by the rule of its host.  Tasks align their own pages first, so a host of any size comes down to
one small wrapper per task before anything is shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm.tables import free_name, table, written

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])[^>]*/>"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"},
           "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Elements, and words in class, id or role, that mark parts of a page which are not its article.
_OUTSIDE = frozenset("nav footer aside menu dialog button select".split())
_HINTS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login menu modal nav navbar navigation newsletter notice popup promo related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
_REPLIES = frozenset("comment comments disqus replies respond".split())
_HEADER = frozenset(["header", "masthead"])
# Their own class or id names what they say, not a part of the page.
_TEXT = frozenset("html body h1 h2 h3 h4 h5 h6 p article main".split())
_ARTICLE = ("article", "main")
_HEADINGS = ("h1", "h2")
_CONTAINERS = ("html", "body", "form", "div", "section", "table", "tbody", "tr", "td")
# Elements that set a part of the page apart.
_BOXES = ("div", "section", "table")
# With fewer pages of a host, that a text never varies says nothing.
_LEAST_PAGES = 3
Slot = tuple[tuple[str, ...], str, int]


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str, shared: frozenset[str] | None) -> str:
    """Name of an element in paths: its tag, `!` or `?` if it is or may be boilerplate, and its class and id,
    of which only the shared names if these are given."""
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes))
    seen = {w.lower() for w in _WORD.findall(names)}
    doubt = "!" if tag in _OUTSIDE else "?" if tag == "form" or tag not in _TEXT and seen & _HINTS else ""
    if not doubt and (tag == "header" or seen & _HEADER):
        doubt = "^"
    own = re.sub(r"[0-9/]+", "", names)
    if shared is not None:
        own = " ".join(name for name in own.split() if name in shared)
    return f"{tag}{doubt} {own}".rstrip()


def text_slots(html: str | None, shared: frozenset[str] | None = None) -> list[Slot]:
    """Blocks of text in page order: (labels of the elements around it, text, characters outside links)."""
    slots: list[Slot] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    plain, linked, at, html = 0, False, 0, html or ""

    def flush() -> None:
        nonlocal plain, linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            slots.append((tuple(label for _, label in stack), text, min(plain, len(text))))
        parts.clear()
        plain, linked = 0, False

    for match in _MARKUP.finditer(html):
        if match.start() > at:
            parts.append(html[at:match.start()])
            plain += 0 if linked else match.start() - at
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append("\n")
            linked = (not match[2]) if tag == "a" else linked
            continue
        flush()
        if match[2]:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _EMPTY:
            closes = _CLOSES.get(tag, ())
            while stack and (stack[-1][0] == "p" or stack[-1][0] in closes):
                stack.pop()
            stack.append((tag, _label(tag, match[4], shared)))
    parts.append(html[at:])
    plain += 0 if linked else len(html) - at
    flush()
    return slots


def _sum(one: list[int], other: list[int]) -> list[int]:
    return [one[0] + other[0], one[1] + other[1]]


def _grouped(items: list[list]) -> list[list]:
    """Items with immediate repetitions of up to four of them folded into repeated ones."""
    for period in range(1, 5):
        out: list[list] = []
        for item in items:
            out.append(item)
            tail, before = out[-period:], out[-2 * period:-period]
            if len(before) == period and all(a[0] == b[0] for a, b in zip(before, tail)):
                del out[-period:]
                for a, b in zip(before, tail):
                    a[1:] = [True, a[2] or b[2], _sum(a[3], b[3]), None if a[4] != b[4] else a[4]]
        items = out
    return items


def page_wrapper(slots: list[Slot]) -> list[list]:
    """A single page's wrapper: items [path, repeated, optional, [characters outside links, all], text or None if variable]; long text by its digest."""
    return _grouped([["/".join(path), False, False, [plain, len(text)], text if len(text) <= 200 else _digest(text)] for path, text, plain in slots])


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """One wrapper for the pages of both."""
    mine, its = [item[0] for item in wrapper], [item[0] for item in other]
    steps = [("equal", 0, len(mine), 0, len(its))] if mine == its else SequenceMatcher(
        None, mine, its, autojunk=False).get_opcodes()
    out = []
    for step, a, b, c, d in steps:
        if step == "equal":
            out.extend([p, r or s, o or q, _sum(n, m), t if t == u else None]
                       for (p, r, o, n, t), (_, s, q, m, u) in zip(wrapper[a:b], other[c:d]))
        else:
            out.extend([p, r, True, n, t] for p, r, _, n, t in [*wrapper[a:b], *other[c:d]])
    return out if mine == its else _grouped(out)


def fixed_boxes(wrapper: list[list], region: str) -> set[str]:
    """Paths of boxes inside the region whose whole text is the same on all pages, but for headings alone."""
    varies, says = set(), set()
    for path, _, _, _, text in wrapper:
        labels = path.split("/")
        above = {"/".join(labels[:i]) for i in range(1, len(labels) + 1)}
        varies |= above if text is None else set()
        says |= above if not re.fullmatch(r"h[1-6]", _last_tag(path)) else set()
    return {path for path in says - varies if _last_tag(path) in _BOXES and path != region and _below(path, [region])}


def article_rule(wrapper: list[list], pages: int = 1) -> tuple[str, list[str]]:
    """(path of the element that holds the articles, paths below which text is not part of them).

    Boilerplate by element name stays out.  A form, or a part that only its class or id makes
    suspicious, stays out if the wrapper supports it (see _is_boilerplate) and it holds no article or
    first heading; a header is one only outside an article.  The
    article is in the article or main element with most variable text, or else in the innermost
    element that has nine tenths of it and leaves no heading outside.  Boxes in it that never vary
    over the host's pages stay out as well; text beside variable text stays, however often it occurs.
    """
    region, outside = _article_region(wrapper)
    return region, sorted(outside | (fixed_boxes(wrapper, region) if pages >= _LEAST_PAGES else set()))


def _article_region(wrapper: list[list]) -> tuple[str, set[str]]:
    """The element of the articles and the boilerplate, before boxes that never vary."""
    paths = {item[0] for item in wrapper}
    outside = set()
    for path in paths:
        labels = path.split("/")
        for i, label in enumerate(labels):
            tag, prefix = label.split(" ")[0], "/".join(labels[:i + 1])
            inside = any(name.split(" ")[0] in _ARTICLE for name in labels[:i])
            if tag.endswith("!") or tag.endswith("^") and not inside:
                outside.add(prefix)
            elif tag.endswith("?"):
                below = {name.split(" ")[0] for p in paths if p.startswith(prefix + "/")
                         for name in p[len(prefix) + 1:].split("/")}
                if not below & {*_ARTICLE, "h1"} and _is_boilerplate(wrapper, prefix, inside):
                    outside.add(prefix)
    left = [item for item in wrapper if not _below(item[0], outside)]
    variable = [item for item in left if item[4] is None] or left
    weight: dict[str, int] = {}
    for path, _, _, (chars, _), _ in variable:
        labels = path.split("/")
        for i in range(1, len(labels) + 1):
            prefix = "/".join(labels[:i])
            weight[prefix] = weight.get(prefix, 0) + chars
    marked = [p for p in weight if p.rsplit("/", 1)[-1].split(" ")[0] in _ARTICLE and weight[p]]
    if marked:
        return max(marked, key=lambda p: (weight[p], -len(p), p)), outside
    region, total = "", sum(item[3][0] for item in variable)
    while True:
        inner = [p for p in weight if p.rpartition("/")[0] == region and weight[p] >= 0.9 * total > 0
                 and _last_tag(p).rstrip("?") in _CONTAINERS]
        if not inner or any(_last_tag(item[0]) in _HEADINGS and not _below(item[0], inner) for item in left):
            return region, outside
        region = inner[0]


def _is_boilerplate(wrapper: list[list], part: str, inside: bool) -> bool:
    """Whether a suspicious part is mostly links, the same on all pages, or has less than a third of the
    text that varies.  The last does not count inside an article, except for replies to it."""
    varies = [item for item in wrapper if item[4] is None or item[2]] or wrapper
    own = [item for item in wrapper if _below(item[0], [part])]
    plain, total = sum(item[3][0] for item in own), sum(item[3][1] for item in own)
    varying = sum(item[3][0] for item in varies if _below(item[0], [part]))
    if 2 * plain < total or not varying:
        return True
    replies = {word.lower() for word in _WORD.findall(part.rpartition("/")[2])} & _REPLIES
    return (not inside or bool(replies)) and 3 * varying < sum(item[3][0] for item in varies)


def _last_tag(path: str) -> str:
    return path.rpartition("/")[2].split(" ")[0]


def _below(path: str, tops: set[str] | list[str]) -> bool:
    return any(not top or path == top or path.startswith(top + "/") for top in tops)


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def article_text(html: str | None, region: str, outside: list[str], shared: frozenset[str] | None = None) -> str:
    """The page's article by its host's rule; if the page lacks the element, all that is not boilerplate."""
    left = [(path, text) for labels, text, _ in text_slots(html, shared)
            if not _below(path := "/".join(labels), outside)]
    return "\n\n".join([text for path, text in left if _below(path, [region])] or [text for _, text in left])


def host_traits(pages: DataFrame, host_col: str, html_col: str) -> DataFrame:
    """(host, names, pages): how many pages a host has, and the class names and ids that more than half of them have."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[str, str]] = Counter()
            for host, html in zip(*(column.to_pylist() for column in batch.columns)):
                labels = {label for path, _, _ in text_slots(html) for label in path}
                seen.update((host, name) for name in {"", *(name for label in labels for name in label.split()[1:])})
            yield pa.RecordBatch.from_arrays([pa.array([host for host, _ in seen], pa.string()), pa.array(
                [name for _, name in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["host", "name", "n"])

    found = written(pages.select(host_col, html_col).mapInArrow(counts, "host string, name string, n long")
                    .groupBy("host", "name").agg(F.sum("n").alias("n")), "traits")
    sizes = found.where("name = ''").select("host", F.col("n").alias("pages"))
    return found.join(sizes, "host").where("2 * n > pages").groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(F.col("name") != "", F.col("name")))).alias("names"), F.first("pages").alias("pages"))


def host_wrappers(pages: DataFrame, host_col: str, html_col: str, names_col: str) -> DataFrame:
    """(host, wrapper): the wrapper, as JSON, of each host's pages, whose shared names are in names_col."""

    def fold(rows: Iterator[tuple[str, list[list]]]) -> dict[str, list[list]]:
        found: dict[str, list[list]] = {}
        for host, wrapper in rows:
            found[host] = align(found[host], wrapper) if host in found else wrapper
        return found

    def sent(found: dict[str, list[list]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()),
                                           pa.array(map(json.dumps, found.values()), pa.string())], ["host", "wrapper"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield sent(fold((host, page_wrapper(text_slots(html, frozenset(names)))) for host, html, names in rows))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, list[list]] = {}
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            found = fold([*last.items(), *((host, json.loads(wrapper)) for host, wrapper in rows)])
            last = dict([found.popitem()])  # the host that the next batch may go on with
            yield sent(found)
        yield sent(last)

    kind = "host string, wrapper string"
    return (pages.select(host_col, html_col, names_col).mapInArrow(own, kind).repartition("host").sortWithinPartitions("host")
            .mapInArrow(merged, kind))


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """pages plus text: the article of each page, blocks joined by an empty line, and n_chars.

    Menus, headers, footers, sidebars, notices, adverts, small forms, scripts, styles, comments and markup
    are left out, and so are boxes that are the same on all of a host's pages; references are decoded, white space within a block made single spaces.  Null or empty
    html gives an empty text.  Pages without a host in their url share one wrapper.  Input columns
    named text or n_chars are replaced.
    """
    host, rule, names, number, made = (free_name(pages, name) for name in ("_host", "_wrapper", "_names", "_pages", "_article"))
    hosted = pages.withColumn(host, F.coalesce(F.lower(F.regexp_extract(url_col, r"//([^/?#]+)", 1)), F.lit("")))

    @F.pandas_udf("string")
    def cut(pages: pd.Series, hosts: pd.Series, wrappers: pd.Series, names: pd.Series, numbers: pd.Series) -> pd.Series:
        rules: dict[str, tuple] = {}
        texts = []
        for html, host, wrapper, shared, number in zip(pages, hosts, wrappers, names, numbers):
            if host not in rules:
                rules[host] = (*article_rule(json.loads(wrapper), number), frozenset(shared))
            texts.append(article_text(html, *rules[host]))
        return pd.Series(texts, dtype=object)

    # Stored, so that Spark knows their size: they are sent to all tasks if small, else joined with hot hosts split.
    traits = written(host_traits(hosted, host, html_col), "host-traits")
    named = hosted.join(traits.select(F.col("host").alias(host), F.col("names").alias(names)), host)
    wrappers = written(host_wrappers(named, host, html_col, names).join(traits, "host"), "wrappers")
    joined = hosted.join(wrappers.toDF(host, rule, names, number), host)
    return (joined.withColumn(made, cut(html_col, host, rule, names, number))
            .withColumns({"text": F.col(made), "n_chars": F.length(made).cast("long")}).drop(host, rule, names, number, made))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every page."""
    return extract_articles(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
