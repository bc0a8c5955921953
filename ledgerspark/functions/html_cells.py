"""Statement pages to one row per table cell.

Spark has no HTML parser (``xpath`` rejects ordinary HTML), so this is the
one step that runs Python: ``mapInArrow`` hands each task Arrow batches of
pages and gets back Arrow batches of cells. Everything after it is built-in
expressions over the cell table.

The parser is the standard library's ``html.parser``. It does not close
``td``, ``th`` or ``tr`` implicitly, so this module does: a new cell closes the
open cell of its table, a new row closes the open row, and a table's end
closes both. A cell inside a nested table belongs only to the innermost
table, while its text still counts toward every enclosing cell's text.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa

VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
     "param", "source", "track", "wbr"]
)

CELL_FIELDS = [
    ("table_pos", pa.int32()),
    ("row_pos", pa.int32()),
    ("cell_pos", pa.int32()),
    ("row_seq", pa.int32()),
    ("cell_seq", pa.int32()),
    ("tag", pa.string()),
    ("classes", pa.list_(pa.string())),
    ("text", pa.string()),
    ("div_text", pa.string()),
    ("div_string", pa.string()),
    ("onclick", pa.string()),
    ("has_anchor", pa.bool_()),
]

KEY_FIELDS = [("cik", pa.string()), ("accession", pa.string()), ("file_name", pa.string())]

CELL_SCHEMA = pa.schema(KEY_FIELDS + CELL_FIELDS)

# The same layout as a Spark DDL string, for mapInArrow.
CELL_DDL = (
    "cik string, accession string, file_name string, table_pos int, row_pos int, "
    "cell_pos int, row_seq int, cell_seq int, tag string, classes array<string>, "
    "text string, div_text string, div_string string, onclick string, has_anchor boolean"
)

# The cell fields that table rows carry, in the order of CELL_FIELDS.
ROW_CELL_FIELDS = ["cell_seq", "tag", "classes", "text", "div_string", "onclick", "has_anchor"]

ROW_DDL = (
    "cik string, accession string, file_name string, rows array<struct<table_pos: int, cells: array<struct<"
    "cell_seq: int, tag: string, classes: array<string>, text: string, div_string: string, onclick: string, "
    "has_anchor: boolean>>>>"
)

# HTML characters whose cells a task holds at once; a single longer page is held whole.
BATCH_CHARS = 1 << 20


def _classes(attrs):
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


def _onclick(attrs):
    """The first onclick; empty when it has no value, None when there is none."""
    for name, value in attrs:
        if name == "onclick":
            return value or ""
    return None


class _Node:
    __slots__ = ("tag", "children")

    def __init__(self, tag):
        self.tag = tag
        self.children = []


def _single_string(node):
    """The node's only string: its single text child, or that of its single element child."""
    while True:
        if len(node.children) != 1:
            return None
        child = node.children[0]
        if isinstance(child, str):
            return child
        node = child


def _text_of(node):
    out = []
    stack = [node]
    while stack:
        current = stack.pop()
        if isinstance(current, str):
            out.append(current)
        else:
            stack.extend(reversed(current.children))
    return "".join(out)


class _Cell:
    __slots__ = ("table_pos", "row_pos", "cell_pos", "row_seq", "cell_seq", "tag", "classes",
                 "parts", "div_root", "div_stack", "div_done", "onclick", "has_anchor")

    def __init__(self, table_pos, row_pos, cell_pos, row_seq, cell_seq, tag, classes):
        self.table_pos = table_pos
        self.row_pos = row_pos
        self.cell_pos = cell_pos
        self.row_seq = row_seq
        self.cell_seq = cell_seq
        self.tag = tag
        self.classes = classes
        self.parts = []
        self.div_root = None
        self.div_stack = None
        self.div_done = False
        self.onclick = None
        self.has_anchor = False


class _Table:
    __slots__ = ("table_pos", "rows", "row_pos", "row_seq", "cells", "cell")

    def __init__(self, table_pos):
        self.table_pos = table_pos
        self.rows = 0
        self.row_pos = None
        self.row_seq = None
        self.cells = 0
        self.cell = None


class CellParser(HTMLParser):
    """Collects every th and td of a page with its position, text, first div and first anchor."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = []
        self.n_tables = 0
        self.n_rows = 0
        self.n_cells = 0
        self.out = []

    # -- structure -------------------------------------------------------
    def _open_cells(self):
        return [t.cell for t in self.tables if t.cell is not None]

    def _close_cell(self, table):
        cell = table.cell
        if cell is None:
            return
        table.cell = None
        div_text = div_string = None
        if cell.div_root is not None:
            div_text = _text_of(cell.div_root)
            div_string = _single_string(cell.div_root)
        self.out.append((
            cell.table_pos, cell.row_pos, cell.cell_pos, cell.row_seq, cell.cell_seq,
            cell.tag, cell.classes, "".join(cell.parts), div_text, div_string,
            cell.onclick, cell.has_anchor,
        ))

    def _close_row(self, table):
        self._close_cell(table)
        table.row_pos = None

    def _open_row(self, table):
        self._close_row(table)
        table.row_pos = table.rows
        table.rows += 1
        table.row_seq = self.n_rows
        self.n_rows += 1
        table.cells = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(_Table(self.n_tables))
            self.n_tables += 1
            return
        if tag == "tr":
            if self.tables:
                self._open_row(self.tables[-1])
            return
        if tag in ("td", "th"):
            if not self.tables:
                return
            table = self.tables[-1]
            self._close_cell(table)
            if table.row_pos is None:
                self._open_row(table)
            table.cell = _Cell(table.table_pos, table.row_pos, table.cells, table.row_seq,
                               self.n_cells, tag, _classes(attrs))
            table.cells += 1
            self.n_cells += 1
            return
        for cell in self._open_cells():
            if cell.div_stack:
                node = _Node(tag)
                cell.div_stack[-1].children.append(node)
                if tag not in VOID_TAGS:
                    cell.div_stack.append(node)
            elif tag == "div" and not cell.div_done:
                cell.div_root = _Node(tag)
                cell.div_stack = [cell.div_root]
                cell.div_done = True
            if tag == "a" and not cell.has_anchor:
                cell.has_anchor = True
                cell.onclick = _onclick(attrs)

    def add_cell(self, tag, classes, inner, onclick, text):
        """A whole cell of the only open table, holding one text, in an ``inner`` link or div if given."""
        table = self.tables[0]
        self._close_cell(table)
        if table.row_pos is None:
            self._open_row(table)
        div = inner == "div"
        self.out.append((
            table.table_pos, table.row_pos, table.cells, table.row_seq, self.n_cells, tag, classes, text,
            text if div else None, text if div and text else None,
            onclick, inner == "a",
        ))
        table.cells += 1
        self.n_cells += 1

    def handle_startendtag(self, tag, attrs):
        if tag in ("table", "tr", "td", "th"):
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)
            return
        for cell in self._open_cells():
            if cell.div_stack:
                cell.div_stack[-1].children.append(_Node(tag))
            if tag == "a" and not cell.has_anchor:
                cell.has_anchor = True
                cell.onclick = next((v for k, v in attrs if k == "onclick"), None)

    def handle_endtag(self, tag):
        if tag == "table":
            if self.tables:
                table = self.tables.pop()
                self._close_row(table)
            return
        if tag == "tr":
            if self.tables:
                self._close_row(self.tables[-1])
            return
        if tag in ("td", "th"):
            if self.tables:
                self._close_cell(self.tables[-1])
            return
        # An end tag closes the innermost open element of its name with all inside it; one that matches none is ignored.
        for cell in self._open_cells():
            depths = [i for i, node in enumerate(cell.div_stack or ()) if node.tag == tag]
            if depths:
                del cell.div_stack[depths[-1]:]
                if not cell.div_stack:
                    cell.div_stack = None

    def parse_html_declaration(self, i):
        """A marked section such as <![if ...]> is a comment up to its '>', as browsers take it."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_data(self, data):
        for cell in self._open_cells():
            cell.parts.append(data)
            if cell.div_stack:
                cell.div_stack[-1].children.append(data)

    def close_tables(self):
        while self.tables:
            self._close_row(self.tables.pop())
        return self.out

    def finish(self):
        self.close()
        return self.close_tables()


_ATTRIBUTES = r"""(?:\s++[a-zA-Z_:][-a-zA-Z0-9_:.]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'=<>`/]++))?+)*+"""

# One token of plain markup: a text run, a start tag whose attributes are all
# name, name="value", name='value' or name=value, or an end tag. Statement
# pages are made of these alone. Most of their cells hold one text, plain or in
# a link or div, and count as one token.
_PLAIN_TOKEN = re.compile(rf"""
    <(t[dh])({_ATTRIBUTES})\s*>(?:<(a|div)({_ATTRIBUTES})\s*>)?([^<]*)(?(3)</\3>|(<span></span>)?)</\1>
  | ([^<]+)
  | <([a-zA-Z][a-zA-Z0-9]*)({_ATTRIBUTES})\s*(/?)>
  | </([a-zA-Z][-.a-zA-Z0-9:_]*)\s*>
""", re.VERBOSE)
_PLAIN_ATTR = re.compile(r"""\s+([a-zA-Z_:][-a-zA-Z0-9_:.]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'=<>`/]+))?""")
# The usual first attributes of cells and links, which spare a look at the others.
_FIRST_CLASS = re.compile(r'\sclass="([^"&]+)"')
_FIRST_ONCLICK = re.compile(r'(?:\sclass="[^"]*")?\sonclick="([^"&]+)"')
_RAW_TEXT_TAGS = frozenset(["script", "style"])
_READ_TAGS = frozenset(["td", "th", "a"])


def _attributes(raw: str) -> list[tuple[str, str | None]]:
    """Names and values of a plain start tag, in the form html.parser gives them."""
    attrs = []
    for name, value in _PLAIN_ATTR.findall(raw):
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        elif not value:
            value = None
        attrs.append((name.lower(), unescape(value) if value and "&" in value else value))
    return attrs


def parse_plain_cells(html: str):
    """Cells of a page of plain markup, or None when the page holds anything else.

    Tags and text are handed to the same handlers as in ``parse_cells``, in
    the order and form html.parser gives them (names lower-cased, entities
    decoded, one text event per run between tags), but found by one regular
    expression pass. A cell of one text outside nested tables is taken whole,
    without the handlers. Comments, declarations, script or style, a '<' that
    opens no tag and any other attribute syntax return None, and the page goes
    through html.parser.
    """
    parser = CellParser()
    start, start_end, end, data = (parser.handle_starttag, parser.handle_startendtag,
                                   parser.handle_endtag, parser.handle_data)
    tables = parser.tables
    pos = 0
    for m in _PLAIN_TOKEN.finditer(html):
        if m.start() != pos:
            return None
        pos = m.end()
        cell, cell_attrs, inner, inner_attrs, content, span, text, tag, raw_attrs, self_closing, end_tag = m.groups()
        if cell is not None:
            if "&" in content:
                content = unescape(content)
            if len(tables) == 1:
                first = _FIRST_CLASS.match(cell_attrs)
                classes = first[1].split() if first else None
                onclick = None
                if inner == "a":
                    first = _FIRST_ONCLICK.match(inner_attrs)
                    onclick = first[1] if first else _onclick(_attributes(inner_attrs))
                parser.add_cell(cell, classes or _classes(_attributes(cell_attrs)), inner, onclick, content)
                continue
            start(cell, _attributes(cell_attrs))
            if inner:
                start(inner, _attributes(inner_attrs))
            if content:
                data(content)
            if span:
                start("span", [])
                end("span")
            if inner:
                end(inner)
            end(cell)
        elif text is not None:
            # Text counts only inside a cell.
            if tables and (len(tables) > 1 or tables[0].cell is not None):
                data(unescape(text) if "&" in text else text)
        elif tag is not None:
            tag = tag.lower()
            if tag in _RAW_TEXT_TAGS:
                return None
            (start_end if self_closing else start)(tag, _attributes(raw_attrs) if raw_attrs and tag in _READ_TAGS else [])
        else:
            end(end_tag.lower())
    if pos != len(html):
        return None
    return parser.close_tables()


def parse_cells_with_html_parser(html: str):
    """Cell tuples of one page through html.parser, for any markup."""
    parser = CellParser()
    parser.feed(html)
    return parser.finish()


def parse_cells(html: str):
    """Cell tuples of one page, in the order of CELL_FIELDS."""
    html = html or ""
    cells = parse_plain_cells(html)
    return parse_cells_with_html_parser(html) if cells is None else cells


def _parsed(batches):
    """Page keys, the page of each cell and the cells, for about ``BATCH_CHARS`` of HTML at a time."""
    for batch in batches:
        keys = [batch.column(name).cast(kind) for name, kind in KEY_FIELDS]
        first, chars, pages, cells = 0, 0, [], []
        for i, content in enumerate(batch.column("content")):
            html = content.as_py() or ""
            found = parse_cells(html)
            cells += found
            pages += [i - first] * len(found)
            chars += len(html)
            if chars >= BATCH_CHARS or i + 1 == len(batch):
                yield [key.slice(first, i + 1 - first) for key in keys], np.array(pages, np.int64), cells
                first, chars, pages, cells = i + 1, 0, [], []


def _columns(cells, fields):
    """Arrow arrays of the named cell fields."""
    columns = list(zip(*cells)) or [()] * len(CELL_FIELDS)
    return [pa.array(columns[i], type=kind) for i, (name, kind) in enumerate(CELL_FIELDS) if name in fields]


def cells_from_batches(batches):
    """mapInArrow body: batches of (cik, accession, file_name, content) to cell batches."""
    for keys, pages, cells in _parsed(batches):
        columns = _columns(cells, [name for name, _ in CELL_FIELDS])
        yield pa.RecordBatch.from_arrays([key.take(pa.array(pages)) for key in keys] + columns, schema=CELL_SCHEMA)


def rows_from_batches(batches):
    """mapInArrow body: the same batches to one row per page, with its table rows and their cells nested."""
    for keys, pages, cells in _parsed(batches):
        table, row, place = (np.array([cell[i] for cell in cells], np.int32) for i in (0, 3, 4))
        order = np.lexsort((place, row, pages))
        table, row, pages = table[order], row[order], pages[order]
        opens = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(pages, prepend=-1))
        inner = pa.StructArray.from_arrays(_columns([cells[i] for i in order], ROW_CELL_FIELDS), ROW_CELL_FIELDS)
        nested = pa.ListArray.from_arrays(pa.array(np.append(opens, len(cells)), pa.int32()), inner)
        rows = pa.StructArray.from_arrays([pa.array(table[opens]), nested], ["table_pos", "cells"])
        bounds = np.searchsorted(pages[opens], np.arange(len(keys[0]) + 1))
        yield pa.RecordBatch.from_arrays([*keys, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)],
                                         [name for name, _ in KEY_FIELDS] + ["rows"])


def _ship_by_value():
    """Send this module's code with the task, so workers need not have the package installed."""
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
