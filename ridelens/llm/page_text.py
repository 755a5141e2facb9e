"""Turn web pages into the text a reader sees.

A small tree builder closes tags that pages leave open, and a renderer walks
the tree: hidden elements are skipped, blocks start on lines of their own,
paragraphs and headings are set apart by an empty line, list items get their
bullet or number, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ridelens.llm.tables import by_small_batches

#: A quote opens a string only as the first character of a value; any other is an ordinary character.
_VALUE = r"=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>\"'][^\s>]*+)?+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|{_VALUE})*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]*)))?")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
#: Never shown.
UNSEEN = frozenset("head script style title noscript iframe noembed noframes template datalist object audio video canvas".split())
#: Never shown within these.
UNSEEN_IN = {
    "svg": frozenset("desc defs metadata symbol clippath mask marker pattern".split()),
    "math": frozenset("annotation annotation-xml".split()),
}
#: Tags that end a drawing or formula left open, unless one of the second set lies between.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
HTML_WITHIN = {"foreignobject", "desc", "annotation-xml", "mi", "mo", "mn", "ms", "mtext"}
#: Set apart by an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside header footer nav main form fieldset address figcaption li dt dd tr td th thead tbody tfoot caption hr details summary center".split()
)
#: Open elements that a new tag ends, unless an element of the second set lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "select": ({"select"}, set()),
    "input": ({"select"}, set()),
    "textarea": ({"select"}, set()),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
}
#: Any other element, and any text, ends an open head.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
#: Tables nested deeper than this are shown as plain blocks.
ALIGNED_DEPTH = 20
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Node:
    __slots__ = ("children", "hidden", "holds_cells", "marks", "start", "tag")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1):
        self.tag, self.hidden, self.start = tag, hidden, start
        self.holds_cells = False  # whether it stands between a row and its cells
        self.marks: frozenset[str] = frozenset()  # what is said of a list of options or an option
        self.children: list[_Node | str] = []


def _opened(tag: str, attributes: str) -> _Node:
    if not attributes.strip(" /"):
        return _Node(tag, tag in UNSEEN)
    given = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)}
    hidden = tag in UNSEEN or "hidden" in given or bool(_HIDING.search(given.get("style", "").lower()))
    start = given.get("start", "")
    node = _Node(tag, hidden, int(start) if re.fullmatch("-?[0-9]{1,9}", start) else 1)
    if tag in ("select", "option"):
        several = {"multiple"} if re.fullmatch("0*([2-9]|[1-9][0-9]+)", given.get("size", "")) else set()
        node.marks = frozenset(several | ({"multiple", "selected", "disabled"} & given.keys()))
    return node


def build_tree(html: str) -> _Node:
    """The elements of a page, with the end tags that it leaves out."""
    root = _Node("html")
    open_nodes, at = [root], 0
    depth: Counter = Counter()

    def close(tags: set[str], within: set[str]) -> None:
        if not any(depth[t] for t in tags):
            return
        for k in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[k].tag in within:
                return
            if open_nodes[k].tag in tags:
                depth.subtract(n.tag for n in open_nodes[k:])
                del open_nodes[k:]
                if len(tags) == 1:
                    return

    def add_text(text: str) -> None:
        if open_nodes[-1].tag == "head" and text.strip(" \t\n\r\f"):
            close({"head"}, set())
        if not depth["svg"] or depth["text"] or depth["foreignobject"]:  # drawings show no other text
            open_nodes[-1].children.append(unescape(text))

    while token := _TOKEN.search(html, at):
        if token.start() > at:
            add_text(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if tag not in EMPTY:
                close({tag}, {"table"} if tag not in ("table", "body", "html", "div") else set())
            continue
        if tag not in IN_HEAD:
            close({"head"}, {"template"})
        if tag in ENDS_DRAWING:
            close({"svg", "math"}, HTML_WITHIN)
        if tag in ENDED_BY:
            close(*ENDED_BY[tag])
        if tag in BLOCKS:
            close({"p"}, {"table", "td", "th", "li", "button", "object"})
        if tag in ("td", "th"):
            for outer in reversed(open_nodes):
                if outer.tag in ("tr", "table") or outer.holds_cells:
                    break
                outer.holds_cells = True
        node = _opened(tag, token[3])
        node.hidden |= any(depth[outer] and tag in unseen for outer, unseen in UNSEEN_IN.items())
        open_nodes[-1].children.append(node)
        if token[3].endswith("/") and (depth["svg"] or depth["math"]) and not depth["foreignobject"]:
            continue  # only there a slash ends an element
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*(?:>|\\Z)", re.I).search(html, at)
            if not node.hidden:
                node.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in EMPTY:
            open_nodes.append(node)
            depth[tag] += 1
    if at < len(html):
        add_text(html[at:])
    return root


class _Page:
    """Lines written so far, and the white space that is due before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.newlines, self.space = 0, False

    def write(self, text: str, verbatim: bool = False) -> None:
        plain = text if verbatim else _SPACE.sub(" ", text)
        own = plain if verbatim else plain.strip(" ")
        if not own:
            self.space |= bool(plain)
            return
        if self.parts and self.newlines:
            self.parts.append("\n" * self.newlines)
        elif self.parts and (self.space or (plain[0] == " " and not verbatim)):
            self.parts.append(" ")
        self.parts.append(own)
        self.newlines, self.space = 0, not verbatim and plain[-1] == " "

    def end_line(self, lines: int) -> None:
        self.newlines, self.space = max(self.newlines, lines), False


def _cells(row: _Node) -> tuple[list[_Node], _Node]:
    """The cells of a row, also those within other elements, and all that stands outside of them."""
    cells, others = [], _Node("div")
    todo = row.children[::-1]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            others.children.append(node)
        elif node.hidden:
            continue
        elif node.tag in ("td", "th"):
            cells.append(node)
        elif node.holds_cells:
            todo += reversed(node.children)
        else:
            others.children.append(node)
    return cells, others


def _rows(table: _Node, nesting: int) -> Iterator[list[str]]:
    for node in table.children:
        if isinstance(node, _Node) and not node.hidden:
            if node.tag == "tr":
                cells, others = _cells(node)
                yield [_rendered(others, nesting)]  # browsers show it before the cells
                yield [_SPACE.sub(" ", _rendered(c, nesting)) for c in cells]
            elif node.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(node, nesting)
            else:
                yield [_rendered(node, nesting)]
        elif isinstance(node, str) and node.strip():
            yield [_SPACE.sub(" ", node).strip()]


def _aligned(rows: list[list[str]]) -> str:
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        if len(row) > 1:
            widths[: len(row)] = [max(w, len(cell)) for w, cell in zip(widths, row)]
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows if any(row))


def _shown_options(select: _Node) -> list:
    """The chosen option of a drop-down list, or all options of an open list, each on its line."""
    options, todo = [], select.children[::-1]
    while todo:
        node = todo.pop()
        if isinstance(node, _Node) and not node.hidden:
            if node.tag == "option":
                options.append(node)
            else:
                todo += reversed(node.children)
    if "multiple" in select.marks:
        return [x for option in options for x in (1, option, 1)]
    chosen = [o for o in options if "selected" in o.marks][-1:]
    return chosen or [o for o in options if "disabled" not in o.marks][:1]


def _rendered(root: _Node, nesting: int = 0) -> str:
    page = _Page()
    #: Nodes still to be shown, and what is to be done once they are; no recursion, as pages nest deeply.
    todo: list = [(child, False, None) for child in reversed(root.children)]
    while todo:
        node, verbatim, bullets = todo.pop()
        if isinstance(node, int):
            page.end_line(node)
        elif isinstance(node, str):
            page.write(node, verbatim)
        elif node.hidden:
            continue
        elif node.tag == "br":
            page.end_line(page.newlines + 1)
        elif node.tag == "select":
            todo += [(x, False, None) for x in reversed(_shown_options(node))]
        elif node.tag == "table" and nesting < ALIGNED_DEPTH:
            page.end_line(2)
            page.write(_aligned(list(_rows(node, nesting + 1))), verbatim=True)
            page.end_line(2)
        else:
            lines = int(node.tag == "text") if node.tag not in BLOCKS else 2 if node.tag in SPACED and bullets is None else 1
            if lines:
                page.end_line(lines)
                todo.append((lines, False, None))
            inner = bullets
            if node.tag in ("ul", "ol", "menu"):
                depth = 0 if bullets is None else bullets[0] + 1
                inner = [depth, node.start if node.tag == "ol" else None]
            if node.tag == "li":
                depth, number = bullets or (0, None)
                mark = "-" if number is None else f"{number}."
                if bullets and number is not None:
                    bullets[1] += 1
                page.write("  " * depth + mark, verbatim=True)
                page.space = True
                todo += [(c, verbatim, [depth, None]) for c in reversed(_without_first_break(node.children))]
            else:
                todo += [(c, verbatim or node.tag == "pre", inner) for c in reversed(node.children)]
    return "".join(page.parts).strip("\n")


def _without_first_break(children: list) -> list:
    """Children of a list item, a first block taken as its text so that the bullet stays on its line."""
    for k, child in enumerate(children):
        if isinstance(child, _Node) and child.tag in ("p", "div") and not child.hidden:
            return [*children[:k], *child.children, 1, *children[k + 1 :]]
        if not isinstance(child, str) or child.strip():
            break
    return children


def page_to_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages have none."""
    return _rendered(build_tree(html or ""))


def extract_page_text(pages: DataFrame, html_col: str = "html", text_col: str = "page_text") -> DataFrame:
    """All rows and columns of ``pages`` but the markup, with the visible text as ``text_col``.

    A column that is already named ``text_col`` is replaced.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html_col, text_col)]
    fields = [*kept, StructField(text_col, StringType())]
    names = [f.name for f in fields]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_to_text(h.as_py()) for h in batch.column(len(names) - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names)

    rows = pages.select(*[pages[f.name] for f in kept], pages[html_col].cast("string").alias(text_col))
    return by_small_batches(rows).mapInArrow(extract, StructType(fields))
