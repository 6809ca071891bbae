"""Main text of web pages by wrappers inferred for each template of a host.

A page is read as a stream of text slots, each with the elements it lies in. Pages of a host
whose text lies in the same main region share a template. Their streams are aligned one after
another: a slot that comes again without new structure in between is a repeated group,
one that some pages lack is optional. The result, a regular expression without alternatives,
is the template's wrapper. Where a wrapper shows that a page's region is only a part of the
template's, the page is read with the template's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import settled

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_DIGIT = re.compile("[0-9]")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that only mark up text inside a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time u var wbr".split())
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind begins.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold text of their own, not a region of the page.
TEXT_TAGS = UNCLOSED | HEADINGS | {"blockquote", "pre", "ul", "ol", "dl", "table"}
# Elements, and whole names in class, id or role, that hold no article text.
NOISE_TAGS = frozenset("head nav header footer aside form button select menu dialog".split())
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo nav navigation navbar menu breadcrumb "
    "breadcrumbs sidebar footer header masthead cookie cookies consent notice alert popup modal overlay newsletter "
    "subscribe signup share sharing social related recommended comment comments respond reply replies widget toolbar "
    "pagination pager login search complementary contentinfo cookie-notice cookie-banner cookie-consent site-header "
    "site-footer page-footer main-navigation site-navigation nav-links nav-menu related-posts related-articles share-buttons "
    "social-share social-links comment-list comments-area comment-form newsletter-signup sidebar-primary widget-area".split()
)
# Elements that are never left out for their names.
KEPT_TAGS = HEADINGS | {"html", "body", "article", "main"}
# Names of elements that serve as ``main``.
MAIN_NAMES = frozenset("main main-content maincontent".split())
# Part of a region's text that an element must hold to be the region itself.
MOST = 0.6
# Parts that the pages of a host are joined in.
SLICES = 256
# A wrapper leaves out slots that fewer than one in so many of its pages have.
RARE = 1000


class Element(NamedTuple):
    """An element that text lies in; ``noise`` tells if its tag or its names say that it holds no article text."""

    tag: str
    name: str
    noise: str


def _element(tag: str, attributes: str) -> Element:
    names = dict.fromkeys(w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split())
    noise = "" if tag in KEPT_TAGS else "tag" if tag in NOISE_TAGS else "name" if not NOISE_WORDS.isdisjoint(names) else ""
    if tag not in TEXT_TAGS | KEPT_TAGS and not MAIN_NAMES.isdisjoint(names):
        return Element("main", "main", noise)
    # names with digits belong to one page, as do those of text and of the whole page
    kept = [] if tag in TEXT_TAGS | KEPT_TAGS else [n.replace("/", "") for n in names if n.isascii() and not _DIGIT.search(n)]
    return Element(tag, ".".join([tag, *kept]), noise)


def blocks(html: str | None) -> list[tuple[tuple[Element, ...], str, bool]]:
    """``(elements, text, linked)`` of every run of text in a block of the page, in order.

    Inline markup joins the text around it; a line break is a blank. Element ends that
    are missing or have no beginning do no harm.
    """
    found: list[tuple[tuple[Element, ...], str, bool]] = []
    path: list[tuple[str, Element]] = []
    run: list[str] = []
    linked, anchor = 0, False

    def close() -> None:
        nonlocal run, linked
        text = " ".join(unescape("".join(run)).split())
        if text:
            found.append((tuple(e for _, e in path), text, 2 * linked > len(text)))
        run, linked = [], 0

    for m in _TOKEN.finditer(html or ""):
        tag = m[3]
        if tag is None:
            token = m[0]
            if token == "<" or token[0] != "<":
                run.append(token)
                linked += len(token) * anchor
            continue
        tag = tag.lower()
        if tag in ("br", "hr", "img"):
            run.append(" ")
        elif tag in INLINE:
            anchor = not m[2] if tag == "a" else anchor
        elif tag in EMPTY:
            continue
        elif m[2]:
            close()
            if any(t == tag for t, _ in path):
                while path.pop()[0] != tag:
                    pass
        else:
            close()
            if tag in UNCLOSED and path and path[-1][0] == tag:
                path.pop()
            path.append((tag, _element(tag, m[4])))
    close()
    return found


def _inside(found: list, tag: str, above: bool) -> list[tuple[str, str]]:
    """Slots in elements ``tag`` that nothing within them, nor ``above`` them, marks as no article text."""
    slots = []
    for path, text, _ in found:
        at = next((i for i, e in enumerate(path) if e.tag == tag), None)
        if at is not None and not any(e.noise for e in path[0 if above else at + 1 :]):
            slots.append(("/".join(e.tag for e in path[at:]), text))
    return slots


def main_region(html: str | None) -> tuple[str, list[tuple[str, str]]]:
    """The element that holds the page's article, and ``(path, text)`` of the slots in and around it.

    That is ``article`` or ``main`` if the page has text in one; best in one outside navigation,
    notices, forms and the like. Else it is the deepest element that holds most of the
    text outside links and leaves no paragraphs behind.
    """
    found = blocks(html)
    for above in (True, False):
        for tag in ("article", "main"):
            slots = _inside(found, tag, above)
            if slots:
                return tag, slots
    good = [b for b in found if not any(e.noise for e in b[0])]
    # a page may lie as a whole in a form or in an element with a misleading name
    good = good or [b for b in found if not any(e.noise == "tag" and e.tag != "form" for e in b[0])]
    slots = [("/".join(e.name for e in path), text) for path, text, _ in good]
    inside, depth, region = good, 0, ""
    while True:
        sizes: Counter = Counter()
        for path, text, linked in inside:
            if len(path) > depth:
                sizes[path[depth]] += len(text) * (not linked)
            elif not linked:
                return region, slots
        best = max(sizes, key=lambda e: (sizes[e], e.name), default=None)
        if best is None or any(e.tag in TEXT_TAGS and n for e, n in sizes.items()) or sizes[best] <= MOST * sum(sizes.values()):
            return region, slots
        region, depth = f"{region}/{best.name}".lstrip("/"), depth + 1
        inside = [b for b in inside if len(b[0]) >= depth and b[0][depth - 1] == best]


def _within(path: str, region: str) -> bool:
    return not region or (path + "/").startswith(region + "/")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        read = [main_region(html) for html in batch.pop("html")]
        yield batch.assign(
            region=[region for region, _ in read], paths=[[p for p, _ in s] for _, s in read], texts=[[t for _, t in s] for _, s in read]
        )


def align(wrapper: list[dict], other: list[dict]) -> list[dict]:
    """``wrapper`` after one more structure or wrapper: new slots go in where they appear, as optional ones."""
    if not wrapper:
        return [dict(s) for s in other]
    seen = {s["path"] for s in other}
    for slot in wrapper:
        slot["optional"] |= slot["path"] not in seen
    known, at = {s["path"]: s for s in wrapper}, 0
    for slot in other:
        old = known.get(slot["path"])
        if old is None:
            wrapper.insert(at, slot | {"optional": True})
            at += 1
        else:
            at = next(i for i, s in enumerate(wrapper) if s is old) + 1
            old["repeated"] |= slot["repeated"]
            old["optional"] |= slot["optional"]
            old["pages"] += slot["pages"]
    return wrapper


def _common(wrapper: list[dict], pages: int) -> list[dict]:
    return [s for s in wrapper if s["pages"] * RARE >= pages]


_SLOTS = "slots array<struct<path: string, repeated: boolean, optional: boolean, pages: long>>"


def _partial_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each template among the pages of a task."""
    wrappers: dict[tuple[str, str], tuple[int, list[dict]]] = {}
    for batch in batches:
        structures: Counter = Counter()
        for host, region, paths in zip(batch.host, batch.region, batch.paths, strict=True):
            times = Counter(p for p in paths if _within(p, region))
            if times:
                structures[host, region, tuple((p, n > 1) for p, n in times.items())] += 1
        for (host, region, slots), n in structures.most_common():
            pages, wrapper = wrappers.get((host, region), (0, []))
            other = [{"path": p, "repeated": again, "optional": False, "pages": n} for p, again in slots]
            wrappers[host, region] = pages + n, _common(align(wrapper, other), pages + n)
    rows = [(host, region, pages, wrapper) for (host, region), (pages, wrapper) in wrappers.items()]
    yield pd.DataFrame(rows, columns=["host", "region", "pages", "slots"])


def _merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[dict] = []
    pages = int(rows.pages.sum())
    for slots in rows.sort_values("pages", ascending=False, kind="stable").slots:
        wrapper = align(wrapper, [s if isinstance(s, dict) else s.asDict() for s in slots])
    wrapper = _common(wrapper, pages)
    text = " ".join(f"({s['path']})" + "?" * s["optional"] + "+" * s["repeated"] for s in wrapper)
    return pd.DataFrame({"host": [key[0]], "region": [key[1]], "pages": [pages], "wrapper": [text], "paths": [[s["path"] for s in wrapper]]})


def _wrappers(read: DataFrame) -> DataFrame:
    return (
        read.select("host", "region", "paths")
        .mapInPandas(_partial_wrappers, f"host string, region string, pages long, {_SLOTS}")
        .groupBy("host", "region")
        .applyInPandas(_merge, "host string, region string, pages long, wrapper string, paths array<string>")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, region, pages, wrapper, paths)`` for every template in ``pages(host, html)``.

    All pages count. Each task aligns its own pages first, so that of a host with very many
    only one short wrapper for each task and template comes together.
    """
    return _wrappers(pages.select("host", "html").mapInPandas(_read, "host string, region string, paths array<string>, texts array<string>"))


def _wider_regions(wrappers: DataFrame) -> DataFrame:
    """``(host, region, wider)``: regions that are only a part of what more pages of the same template have."""
    parts = F.split("region", "/")
    around = wrappers.where("instr(region, '/') > 0").select(
        "host", "region", F.col("pages").alias("n"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias("wider"),
    )
    templates = wrappers.select("host", F.col("region").alias("wider"), "pages", "paths")
    return (
        around.join(templates, ["host", "wider"])
        .where((F.col("pages") > F.col("n")) & F.exists("paths", lambda p: F.startswith(F.concat(p, F.lit("/")), F.concat("region", F.lit("/")))))
        .groupBy("host", "region")
        .agg(F.min_by("wider", F.length("wider")).alias("wider"))
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages(page_id, url, html)``: ``(page_id, url, text, n_chars)``.

    ``text`` is the article's blocks in page order joined by one blank, with character
    references decoded and white space as single blanks; ``n_chars`` counts its code
    points. Missing, empty and text-free pages give an empty text. Pages without a
    host in their address count as one host. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    read = settled(
        pages.select("page_id", "url", host.alias("host"), "html").mapInPandas(
            _read, "page_id long, url string, host string, region string, paths array<string>, texts array<string>"
        ),
        "pages",
    )
    # few rows, copied for every slice, so that a host with very many pages is joined in as many tasks
    wider = settled(_wider_regions(settled(_wrappers(read), "wrappers")), "wider").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    )
    region = F.coalesce("wider", "region")
    slots = F.filter(
        F.arrays_zip("paths", "texts"),
        lambda s: (region == "") | F.startswith(F.concat(s["paths"], F.lit("/")), F.concat(region, F.lit("/"))),
    )
    return (
        read.withColumn("slice", F.pmod(F.xxhash64("page_id", "url"), F.lit(SLICES)).cast("int"))
        .join(wider, ["host", "region", "slice"], "left")
        .select("page_id", "url", F.array_join(F.transform(slots, lambda s: s["texts"]), " ").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
