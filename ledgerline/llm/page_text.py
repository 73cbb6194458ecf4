"""Visible text of web pages, laid out as a browser would.

Elements open and close as the markup says, or as it implies: a new list item
ends the one before, a block ends an open paragraph.  When an element closes,
its content becomes lines of text: paragraphs stand apart, list items get a
marker and an indent, table cells line up in columns.  Since every element is
laid out once, when it closes, deep nesting costs nothing extra.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tables

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Their content is text up to the end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = set("head script style title template noscript iframe noembed noframes datalist object video audio canvas".split())
#: Drawings and formulas, where ``/>`` ends an element, and what browsers do not show of them.
FOREIGN = {"svg", "math"}
UNDRAWN = set("desc metadata defs symbol clippath mask marker pattern annotation annotation-xml mphantom".split())
#: Blocks with an empty line around them, and blocks on lines of their own.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = APART | set(
    "html body div article section nav aside header footer main address form fieldset legend details summary "
    "figcaption li dt dd tr thead tbody tfoot caption td th option center".split()
)
#: What a start tag ends, if open within the innermost of the second set.
ROWS = {"thead", "tbody", "tfoot"}
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **{tag: (ROWS, {"table"}) for tag in ROWS},
    "body": ({"head"}, set()),
}
#: Elements that an end tag of something outside them does not close.
SCOPES = {"table", "td", "th", "body", "html"}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)|<[!?/][^>]*>?|[^<]+|<", re.S)
#: Attributes up to the end of a tag, where ``>`` may stand in quotes.
TO_END = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
#: Attributes that change what is shown or where.
MATTERS = re.compile("hidden|style|start|span", re.I)
STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
START = re.compile(r"\s*([+-]?\d{1,9})")
BLANKS = re.compile(r"[ \t\r\n\f]+")

BREAK = "\x00"
#: Quotes and definitions are set in by two blanks each, up to so many.
DEEPEST = 40
#: The most columns or rows that a cell can span.
WIDEST = 1000


class Block:
    """Finished lines; ``apart`` if empty lines go around them; cells keep their row."""

    def __init__(self, tag: str, lines: list[str], apart: bool, cells: list[Block] | None = None, span=(1, 1)):
        self.tag, self.lines, self.apart, self.cells, self.span = tag, lines, apart, cells, span


class Element:
    """An open element: ``hidden`` with all in it, or only ``unseen``, which elements in it may undo."""

    def __init__(self, tag: str, hidden: bool, unseen: bool, foreign: bool, values: dict[str, str]):
        self.tag, self.hidden, self.unseen, self.foreign, self.items = tag, hidden, unseen, foreign, []
        self.number = whole_number(values.get("start", "")) if tag == "ol" else 1
        self.span = tuple(min(max(whole_number(values.get(x, "")), 1), WIDEST) for x in ("colspan", "rowspan"))


def whole_number(text: str) -> int:
    found = START.match(text)
    return int(found[1]) if found else 1


def named_values(attributes: str) -> dict[str, str]:
    """Attributes by lower-case name; of a repeated one the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def hiding(values: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether attributes hide an element with all in it; and whether it is unseen, if they say so."""
    # The last declaration counts, important ones before all others.
    declared = sorted(STYLE.findall(values.get("style", "")), key=lambda found: bool(found[2]))
    style = {name.lower(): value.lower() for name, value, _ in declared}
    unseen = {"hidden": True, "collapse": True, "visible": False}.get(style.get("visibility", ""))
    return "hidden" in values or style.get("display") == "none", unseen


def lay_out(items: list[str | Block], keep_blanks: bool) -> list[str]:
    """Lines of a block: its loose text and the blocks in it, top to bottom."""
    lines: list[str] = []
    loose: list[str] = []
    gap = False

    def add(new: list[str], apart: bool) -> None:
        nonlocal gap
        if new:
            if lines and (gap or apart):
                lines.append("")
            lines.extend(new)
            gap = apart

    def flush() -> None:
        text = "".join(loose)
        loose.clear()
        if keep_blanks:
            add(text.replace(BREAK, "\n").strip("\n").split("\n") if text.strip() else [], False)
        elif text:
            add("\n".join(BLANKS.sub(" ", x).strip(" ") for x in text.split(BREAK)).strip("\n").split("\n"), False) if text.strip(" \t\r\n\f" + BREAK) else None

    for item in items:
        if isinstance(item, str):
            loose.append(item)
        else:
            flush()
            add(item.lines, item.apart)
    flush()
    return lines


def in_columns(rows: list[list[Block]]) -> list[list[list[str]]]:
    """The lines of each cell at its column; places that a wider or higher cell covers are empty."""
    placed, covered = [], {}
    for row in rows:
        cells: list[list[str]] = []

        def skip() -> None:
            while covered.get(len(cells), 0):
                covered[len(cells)] -= 1
                cells.append([])

        for cell in row:
            skip()
            columns, height = cell.span
            if height > 1:
                covered |= {len(cells) + i: height - 1 for i in range(columns)}
            cells += [cell.lines, *([[]] * (columns - 1))]
        skip()
        while cells and not cells[-1]:
            cells.pop()
        placed.append(cells)
    return placed


def align(rows: list[list[list[str]]]) -> list[str]:
    """Table rows as lines, each column as wide as its widest line."""
    widths: list[int] = []
    for row in rows:
        widths.extend([0] * (len(row) - len(widths)))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], *map(len, cell or [""]))
    lines = []
    for row in rows:
        for at in range(max((len(cell) for cell in row), default=0)):
            parts = [cell[at] if at < len(cell) else "" for cell in row]
            lines.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
    return lines


def close(element: Element, parent: Element) -> None:
    """Lay out ``element`` and hand it to ``parent``."""
    tag, items = element.tag, element.items
    if element.hidden:
        return
    if tag not in BLOCKS and not (element.foreign and tag == "text"):
        parent.items.extend(items)
        return
    if tag == "tr":
        cells = [x for x in items if isinstance(x, Block) and x.tag in ("td", "th")]
        rest = lay_out([x for x in items if isinstance(x, str) or x.tag not in ("td", "th")], False)
        parent.items.append(Block(tag, rest, False, cells))
        return
    if tag in ROWS:
        parent.items.extend(items)
        return
    if tag == "table":
        rows = [x for x in items if isinstance(x, Block) and x.cells is not None]
        outside = lay_out([x for x in items if isinstance(x, str) or x.cells is None], False)
        stray = [line for row in rows for line in row.lines]
        parent.items.append(Block(tag, outside + stray + align(in_columns([row.cells for row in rows])), True))
        return
    lines = lay_out(items, tag == "pre")
    if tag == "li" and lines:
        mark = "- "
        if parent.tag == "ol":
            mark, parent.number = f"{parent.number}. ", parent.number + 1
        lines = [mark + lines[0], *(" " * len(mark) + line if line else "" for line in lines[1:])]
    elif tag in ("dd", "blockquote"):
        lines = ["  " + line if line and not line.startswith(" " * DEEPEST) else line for line in lines]
    parent.items.append(Block(tag, lines, tag in APART, span=element.span))


def visible_text(page: str | None) -> str:
    """All visible text of an HTML page."""
    page = (page or "").replace(BREAK, "")
    stack = [Element("", False, False, False, {})]
    #: Where in the stack elements of each tag are open, and whether quotes still end.
    open_at: dict[str, list[int]] = defaultdict(list)
    quotes_end = True

    def finish() -> None:
        done = stack.pop()
        open_at[done.tag].pop()
        close(done, stack[-1])

    def innermost(tags: set[str]) -> int:
        return max((open_at[tag][-1] for tag in tags if open_at.get(tag)), default=0)

    def end(tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags`` and what is open in it, unless one of ``within`` is in between."""
        first = innermost(tags)
        if first and first >= innermost(within):
            while len(stack) > first:
                finish()

    def show(item: str | Block) -> None:
        if not stack[-1].unseen:
            stack[-1].items.append(item)

    at = 0
    while token := TOKEN.match(page, at):
        at = token.end()
        ending, tag = token.groups()
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                show(unescape(token[0]))
            continue
        rest = TO_END.match(page, at) if quotes_end else None
        if rest is None:
            # A quote or the tag never ends.  Without quotes, tags end at the next ``>``, or the rest is text.
            quotes_end, until = False, page.find(">", at)
            if until < 0:
                show(unescape(page[token.start() :]))
                break
            attributes, at = page[at:until], until + 1
        else:
            attributes, at = rest[1], rest.end()
        tag = tag.lower()
        if ending:
            if tag == "br":
                show(BREAK)
            else:
                end({tag}, SCOPES - {tag} if tag not in ("table", "tr", "body", "html", *ROWS) else {"table"} - {tag})
            continue
        if tag in IMPLIED_END:
            end(*IMPLIED_END[tag])
        elif tag in BLOCKS:
            end({"p"}, SCOPES | {"button", "li", "div"})
        if tag == "br":
            show(BREAK)
        if tag in VOID:
            if tag == "hr":
                show(Block(tag, [], True))
            continue
        inside = stack[-1].foreign and stack[-1].tag != "foreignobject" and tag not in BLOCKS
        if inside and attributes.endswith("/"):
            continue
        values = named_values(attributes) if MATTERS.search(attributes) else {}
        hidden, unseen = hiding(values)
        hidden = hidden or tag in INVISIBLE or inside and tag in UNDRAWN
        unseen = stack[-1].unseen if unseen is None else unseen
        open_at[tag].append(len(stack))
        stack.append(Element(tag, hidden, unseen, inside or tag in FOREIGN, values))
        if tag in RAW:
            finish_tag = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            until = finish_tag.start() if finish_tag else len(page)
            show(unescape(page[at:until]))
            at = until
    while len(stack) > 1:
        finish()
    return "\n".join(lay_out(stack[0].items, False))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    A null page has an empty text.  Repeated rows are each returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of all ``pages``."""
    return extract(tables.read(spark, data_dir, "pages"))
