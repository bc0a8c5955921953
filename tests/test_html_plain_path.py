"""The plain-markup scanner gives exactly the cells html.parser gives, or steps aside."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.functions.html_cells import parse_cells, parse_cells_with_html_parser, parse_plain_cells

TAGS = ["table", "TABLE", "tr", "td", "th", "TD", "div", "a", "span", "b", "br", "sup", "p"]
ATTRIBUTES = ['class="pl"', "class='nump num'", 'class="text"', "class=th", 'class=""', "onclick",
              'onclick="show(this, \'defref_us-gaap_Assets\', window );"', 'onclick="a &amp; b"',
              'ONCLICK="x"', 'style="width: 200px;"', 'title="a > b"', "colspan=2", 'data-x="1"']
TEXTS = ["Assets", "$ 1,200", "(7)", "&#160;", "&nbsp;", "&amp;", "Dec. 31, 2023", " ", "\n", "a &b", "12[1]",
         "x > y", "&unknown;"]
# Pieces that the scanner does not take, so such pages must go through html.parser.
OTHER = ["<!-- note -->", "<!DOCTYPE html>", "a < b", "<script>var a = '<td>';</script>", "<o:p>", "<a/b>",
         "<td class==x>", "</td x>", "<", "<style>td {}</style>"]


def tag(name, attrs, kind):
    if kind == "end":
        return f"</{name}>"
    inner = "".join(" " + a for a in attrs)
    return f"<{name}{inner}{' /' if kind == 'self' else ''}>"


piece = st.one_of(
    st.builds(tag, st.sampled_from(TAGS), st.lists(st.sampled_from(ATTRIBUTES), max_size=3),
              st.sampled_from(["start", "start", "end", "self"])),
    st.sampled_from(TEXTS),
)


@settings(max_examples=400, deadline=None)
@given(st.lists(piece, max_size=60))
def test_plain_pages_parse_as_html_parser_does(pieces):
    html = "".join(pieces)
    plain = parse_plain_cells(html)
    assert plain is not None
    assert plain == parse_cells_with_html_parser(html)


@settings(max_examples=200, deadline=None)
@given(st.lists(piece, max_size=30), st.sampled_from(OTHER), st.lists(piece, max_size=30))
def test_other_markup_goes_through_html_parser(before, other, after):
    html = "".join(before) + other + "".join(after)
    assert parse_plain_cells(html) is None
    assert parse_cells(html) == parse_cells_with_html_parser(html)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_pages_parse_as_html_parser_does(data_root, folder):
    contents = pq.read_table(data_root / folder / "report_pages.parquet", columns=["content"]).column("content")
    for html in contents.to_pylist():
        assert parse_cells(html) == parse_cells_with_html_parser(html)


def test_odd_declarations_lose_no_cells():
    # Made-up markup with an unknown marked section inside a row.
    page = "<table><tr><td>a</td><![foo[x]]><td>b</td></tr><tr><td>c</td></tr></table>"
    assert [cell[7] for cell in parse_cells(page)] == ["a", "b", "c"]


def test_end_tags_close_elements_of_their_name():
    def div_texts(inner):
        return [cell[8] for cell in parse_cells(f"<table><tr><th>{inner}</th></tr></table>")]

    assert div_texts("<div><p>Dec. 31, 2023</div>x") == ["Dec. 31, 2023"]
    assert div_texts("<div>Dec. 31,</p> 2023</div>x") == ["Dec. 31, 2023"]
