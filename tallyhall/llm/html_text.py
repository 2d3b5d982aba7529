"""Main text of web pages, by their markup and by what pages of one site share."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.words import slices
from tallyhall.sources.scratch import staged

#: Elements that hold the main text, elements whose content is never part of it, and those that end a line.
MAIN = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "iframe", "object", "svg", "canvas", "head"}
BLOCKS = (
    MAIN | ASIDE | {"address", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure"}
    | {"h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th"}
    | {"thead", "title", "tr", "ul"}
)

#: Elements that are much the same on all pages of a site; adverts and notices change.
FRAME = {"nav", "menu", "header", "footer"}

#: Blocks that nest and must be closed; the others are closed by the next block.
NESTED = MAIN | ASIDE | {"div", "section", "ul", "ol", "dl", "table", "figure", "fieldset", "details", "blockquote", "p", "li"}

#: Words in a block's class, id or role that mark menus, notices, adverts and comments.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|header|masthead"
    r"|footer|notice|cookies?|consent|alert|popup|modal|newsletter|subscribe|comments?|replies|respond|disqus|share|social|related|widget"
    r"|search|login|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)", re.IGNORECASE | re.DOTALL)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


#: Parts of a query string that tell where a visitor came from, not which page it is.
TRACKING = r"(?i)(?<=[?&;])(?:utm_\w*|fbclid|gclid|dclid|msclkid|yclid|mc_[ce]id|igshid|phpsessid|jsessionid)=[^&;]*[&;]?"

#: Lines of so many characters count as running text; most menus and notices stay below.
RUNNING = 60

#: Pages with so many characters of running text in common can be copies; less may be a notice of the site.
COPIED = 200

#: So many pages, none a near copy of another, are kept to compare the following ones with.
KEPT = 8


def page_lines(page: str) -> tuple[list[str], bool]:
    """The lines of text of a page, one for each block, and whether markup names the main text.

    If the page has an ``article`` or ``main`` element, the lines are those inside it, and
    else all. Blocks that are menus, headers, footers, sidebars, notices, adverts, forms or
    comments, by element or by class, id or role, are left out in either case.
    """
    lines, _, has_main = page_parts(page)
    return lines, has_main


def page_parts(page: str) -> tuple[list[str], list[str], bool]:
    """What ``page_lines`` returns, with the lines of the menus, headers and footers in between."""
    page = _HIDDEN.sub(" ", page)
    inside: list[tuple[str, bool, str]] = []  # open blocks: name, whether in the main text, the block that puts them aside
    lines: list[tuple[str, bool, str]] = []
    parts: list[str] = []

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, *inside[-1][1:]) if inside else (text, False, ""))

    at, has_main = 0, False
    for tag in _TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        end_line()
        if tag[1]:
            for k in range(len(inside) - 1, -1, -1):
                if inside[k][0] == name:
                    del inside[k:]
                    break
        elif name in NESTED:
            while inside and name in ("p", "li") and inside[-1][0] in ("p", name):
                inside.pop()
            _, main, aside = inside[-1] if inside else ("", False, "")
            names = " ".join("".join(x) for x in _NAMES.findall(tag[3])) if tag[3] else ""
            if not aside and (name in ASIDE or (name not in MAIN and ASIDE_NAMES.search(names))):
                aside = name
            main = main or (name in MAIN and not aside)
            has_main = has_main or main
            if not tag[3].endswith("/"):
                inside.append((name, main, aside))
    parts.append(page[at:])
    end_line()
    taken = [text for text, main, aside in lines if not aside and (main or not has_main)]
    return taken, [text for text, _, aside in lines if aside in FRAME], has_main


def without_shared_lines(lines: list[str], others: list[str]) -> list[str]:
    """``lines`` less a longest common subsequence with ``others``."""
    shared = shared_places(lines, others)
    return [x for i, x in enumerate(lines) if i not in shared]


def shared_places(lines: list[str], others: list[str]) -> set[int]:
    """The places in ``lines`` of a longest common subsequence with ``others``."""
    places: dict[str, list[int]] = {}
    for k in range(len(others) - 1, -1, -1):
        places.setdefault(others[k], []).append(k)
    ends: list[int] = []  # the earliest place at which a common subsequence of each length can end
    tails: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        for k in places.get(line, ()):
            length = bisect_left(ends, k)
            node = (i, tails[length - 1] if length else None)
            if length == len(ends):
                ends.append(k)
                tails.append(node)
            else:
                ends[length], tails[length] = k, node
    shared, node = set(), tails[-1] if tails else None
    while node:
        shared.add(node[0])
        node = node[1]
    return shared


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, as ``(id, url, text)`` per row; ``''`` if there is none.

    White space inside a block becomes one space and blocks are joined by line feeds.
    Pages are laid in the order of host and address and each is compared with the nearest
    page of the same host that is another page: not the same address by another scheme or
    with other tracking parameters, not the same text, and not a near copy, which shares
    half of its running text or holds all of it. Lines that both have, in the same order,
    are taken for the site's and deleted. Where markup names the main text, articles may
    share a licence or a quotation, so there a common line only goes if both pages also have
    it in a menu, header or footer.

    A page without such a neighbour keeps all its lines. So do the pages of a site whose
    notices are longer than what differs, if it has no other kind of page: nothing tells
    them from near copies. Partitions pass the pages at their edges on to each other, so
    that it does not matter where the order is cut. NULL and empty pages have no text;
    other columns are ignored.

    Only digests of the lines are sorted and compared. The texts are cut out in a second pass
    over the pages, which leaves out what the comparison found.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("page", F.xxhash64("html"))
    key = f"id {dict(rows.dtypes)['id']}, url string, page long"

    found = staged(rows.mapInArrow(_digests, f"{key}, text string, frame string, marked boolean").where("text != ''"), "page-lines")
    parts = r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, parts, 1))
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), TRACKING, "")
    lined = found.select(
        "*", host.alias("host"), F.regexp_replace(F.concat(host, path), "[/?&;]+$", "").alias("address"),
        F.lit(0).alias("nearness"), F.lit(None).cast("array<boolean>").alias("gone"), F.lit(0).alias("part"), F.lit(0).alias("side"),
    )
    schema, order = lined.schema, ["host", "address", "id"]
    dealt = staged(lined.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_with_edges, schema), "ordered-pages")
    order = ["part", "side", *order]
    back = [F.desc(c) for c in order]
    before = dealt.where("side < 0").repartition(1).sortWithinPartitions(*order).mapInArrow(_carry, schema)
    after = dealt.where("side > 0").repartition(1).sortWithinPartitions(*back).mapInArrow(_carry, schema)
    ordered = dealt.where("side = 0").unionByName(before).unionByName(after).repartitionByRange("part")
    forward = ordered.sortWithinPartitions(*order).mapInArrow(_compare, schema)
    both = forward.sortWithinPartitions(*back).mapInArrow(_compare, schema).where("side = 0 and exists(gone, x -> x)")
    # copies of a row have the same neighbour; few pages may lose a line, and then Spark broadcasts the list
    shared = staged(both.select("id", "url", "page", "gone").dropDuplicates(["id", "url", "page"]), "shared-lines")

    texts = rows.mapInArrow(_texts, f"{key}, text string").alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("id", "url", "page")]
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.get("gone", k)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept)
    return texts.join(shared.alias("s"), same, "left").select("t.id", "t.url", text.alias("text"))


def _digest(line: str) -> str:
    """A short stand-in for a line, which begins with its length."""
    return f"{len(line)}:{blake2b(line.encode(), digest_size=8).hexdigest()}"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page as digests, and those of them that its menus, headers or footers repeat."""
    for piece in slices(batches, "html"):
        texts, frames, marked = [], [], []
        for page in piece.column("html").to_pylist():
            lines, frame, has_main = page_parts(page)
            texts.append("\n".join(map(_digest, lines)))
            frames.append("\n".join(map(_digest, sorted(set(lines) & set(frame)))))
            marked.append(has_main)
        columns = [*(piece.column(c) for c in ("id", "url", "page")), pa.array(texts, pa.string()), pa.array(frames, pa.string()), pa.array(marked)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "url", "page", "text", "frame", "marked"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "html"):
        texts = ["\n".join(page_lines(x)[0]) for x in piece.column("html").to_pylist()]
        columns = [*(piece.column(c) for c in ("id", "url", "page")), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "url", "page", "text"])


def _common(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _copies(a: dict, b: dict, parts: bool = False) -> bool:
    """Whether two pages are the same page or share half of their running text; with ``parts``, also whether one holds the other's."""
    if a["text"] == b["text"] or a["address"] == b["address"] != "":
        return True
    shared = sum(map(_length, a["running"] & b["running"]))
    short, long = sorted((a["length"], b["length"]))
    return shared >= COPIED and (2 * shared >= long or (parts and 10 * shared >= 9 * short))


def _length(digest: str) -> int:
    return int(digest.partition(":")[0])


def _seen(page: dict) -> dict:
    """What later pages are compared with."""
    running = frozenset(x for x in page["text"].split("\n") if _length(x) >= RUNNING)
    return {k: page[k] for k in ("host", "address", "text", "frame")} | {"running": running, "length": sum(map(_length, running))}


def _keep(kept: list[dict], seen: dict) -> list[dict]:
    """``kept`` with one more page in front, without its copies and pages of other hosts."""
    return [seen, *(x for x in kept if x["host"] == seen["host"] and not _copies(x, seen))][:KEPT]


def _edge(kept: Iterable[dict], part: int, side: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pages to compare with in ``part``, one a batch: before its own pages if ``side`` is -1, behind them if it is 1."""
    for x in kept:
        row = {k: x[k] for k in ("host", "address", "text", "frame")} | {"nearness": 0, "part": part, "side": side}
        yield pa.RecordBatch.from_pylist([row], schema=schema)


def _with_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pages of a partition and add those that the partitions before and behind it need."""
    part, schema = TaskContext.get().partitionId(), None
    first: list[dict] = []
    last: list[dict] = []
    for piece in slices(batches, "text"):
        schema = pa.schema([field.with_nullable(True) for field in piece.schema])
        pages = piece.to_pylist()
        for page in pages:
            page["part"] = part
            seen = _seen(page)
            last = _keep(last, seen)
            if not first or (len(first) < KEPT and first[0]["host"] == seen["host"] and not any(_copies(x, seen) for x in first)):
                first.append(seen)
        yield pa.RecordBatch.from_pylist(pages, schema=schema)
    if schema:
        yield from _edge(last, part, -1, schema)
        yield from _edge(first, part, 1, schema)


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the edges of all partitions in turn, the pages that each needs from those passed before it."""
    kept: list[dict] = []
    part = None
    for piece in slices(batches, "text"):
        for page in piece.to_pylist():
            if page["part"] != part:
                part = page["part"]
                yield from _edge(kept, part, page["side"], piece.schema)
            kept = _keep(kept, _seen(page))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each page with the nearest other page before it, if that is nearer than the one it was compared with.

    ``gone`` tells for each line whether the comparison deletes it, ``nearness`` how much of
    their addresses the two pages share. Of pages that copy each other only the last is kept, so
    the next other page is found behind any number of copies.
    """
    kept: list[dict] = []  # the last first
    part = None
    for piece in slices(batches, "text"):
        pages = piece.to_pylist()
        for page in pages:
            if page["part"] != part:
                kept, part = [], page["part"]
            seen = _seen(page)
            other = next((x for x in kept if x["host"] == seen["host"] and not _copies(x, seen, parts=True)), None)
            if other and page["side"] == 0 and (nearness := 1 + _common(other["address"], page["address"])) > page["nearness"]:
                page["nearness"] = nearness
                lines = page["text"].split("\n")
                shared = shared_places(lines, other["text"].split("\n"))
                if page["marked"]:
                    frame = {*page["frame"].split("\n")} & {*other["frame"].split("\n")}
                    shared = {k for k in shared if lines[k] in frame}
                page["gone"] = [k in shared for k in range(len(lines))]
            kept = _keep(kept, seen)
        yield pa.RecordBatch.from_pylist(pages, schema=piece.schema)
