"""Statement page extraction on small hand-written pages, including untidy HTML."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.html_cells import parse_cells
from ledgerspark.operators import extract
from ledgerspark.sources.pages import page_cells

EXAMPLE = """<table>
  <tr><th class="tl">Operations - USD ($)<br>$ in Millions</th>
      <th class="th" colspan="2">12 Months Ended</th></tr>
  <tr><th class="th"><div>Dec. 31, 2023</div></th>
      <th class="th"><div>Dec. 31, 2022</div></th></tr>
  <tr><td class="pl"><a onclick="show(this, 'defref_us-gaap_Revenues', window);">Sales</a></td>
      <td class="nump">$ 1,200</td><td class="nump">$ 950.5</td></tr>
  <tr><td class="pl custom"><a onclick="show(this, 'defref_aaa_Rebates', window);">Rebates</a></td>
      <td class="text">&nbsp;</td><td class="num">(7)</td></tr>
</table>"""


def page(header: str, dates, lines) -> str:
    """A statement page: header cell, date headers, and lines of (concept, [(class, text)])."""
    th = "".join(f'<th class="th"><div>{d}</div></th>' for d in dates)
    rows = []
    for concept, cells in lines:
        anchor = (f"<a onclick=\"show(this, 'defref_{concept}', window);\">x</a>"
                  if concept is not None else "<a>x</a>")
        tds = "".join(f'<td class="{c}">{t}</td>' for c, t in cells)
        rows.append(f'<tr><td class="pl">{anchor}</td>{tds}</tr>')
    return f'<table><tr><th class="tl">{header}</th></tr><tr>{th}</tr>{"".join(rows)}</table>'


def pages_df(spark, pages: dict):
    rows = [("0000000001", "acc", name, html) for name, html in pages.items()]
    return spark.createDataFrame(rows, "cik string, accession string, file_name string, content string")


class Extracted:
    def __init__(self, spark, pages: dict):
        self.pages = pages_df(spark, pages)
        self.cells = page_cells(self.pages).cache()
        self.lines = extract.statement_lines(self.cells)
        self.stmt = extract.statement_cells(self.cells, self.lines)
        self.periods = extract.statement_periods(self.cells)
        self.units = extract.statement_units(self.cells, self.pages.select("cik", "accession", "file_name"))
        self.amounts = extract.statement_amounts(self.stmt, self.units)
        self.checks = extract.page_checks(self.lines, self.stmt, self.periods, self.amounts,
                                          self.pages.select("cik", "accession", "file_name"))
        self.aligned = extract.align_periods(self.stmt, self.periods, self.amounts, self.units)

    def reason(self, name):
        return self.checks.filter(F.col("file_name") == name).first()["reason"]

    def values(self, name):
        rows = self.aligned.filter(F.col("file_name") == name).orderBy("row_pos", "col_pos").collect()
        return [(r.concept, r.period_end.isoformat() if r.period_end else None, r.value) for r in rows]


def test_example_page_values(spark):
    ex = Extracted(spark, {"R4.htm": EXAMPLE})
    assert ex.values("R4.htm") == [
        ("us-gaap_Revenues", "2023-12-31", Decimal("1200000.000000")),
        ("us-gaap_Revenues", "2022-12-31", Decimal("950500.000000")),
        ("aaa_Rebates", "2023-12-31", None),
        ("aaa_Rebates", "2022-12-31", Decimal("-7000.000000")),
    ]
    unit = ex.units.first()
    assert (unit.scale, unit.multiplier) == ("millions", 1000)
    assert ex.reason("R4.htm") is None


def test_dates_normalised(spark):
    html = page("", ["Dec. 31, 2023", "May 1, 2021", "June 30, 2022", "Sept. 30, 2020", "DEC. 31, 2019",
                     "Fiscal 2020"], [])
    got = [(r.col_pos, r.period_end) for r in Extracted(spark, {"p": html}).periods.orderBy("col_pos").collect()]
    assert [d.isoformat() if d else None for _, d in got] == [
        "2023-12-31", "2021-05-01", "2022-06-30", "2020-09-30", "2019-12-31", None
    ]


def test_date_cell_needs_single_string_div(spark):
    html = ('<table><tr><th class="th"><div>Dec. 31, 2023</div></th>'
            '<th class="th"><div>Dec. 31, <b>2022</b></div></th>'
            '<th class="th">Dec. 31, 2021</th><th class="th"><div><span>Dec. 31, 2020</span></div></th></tr></table>')
    got = [r.raw for r in Extracted(spark, {"p": html}).periods.orderBy("col_pos").collect()]
    assert got == ["Dec. 31, 2023", "Dec. 31, 2020"]


@pytest.mark.parametrize("header,scale,multiplier", [
    ("shares in Thousands, $ in Millions", "mixed", 1),
    ("$ in Thousands", "thousands", 1),
    ("$ in Millions", "millions", 1000),
    ("In Thousands, unless otherwise specified", "mixed", 1),
    ("USD ($)", "unstated", 1),
])
def test_units(spark, header, scale, multiplier):
    unit = Extracted(spark, {"p": page(header, ["Dec. 31, 2023"], [])}).units.first()
    assert (unit.scale, unit.multiplier) == (scale, multiplier)


def test_page_without_header_is_unstated(spark):
    unit = Extracted(spark, {"p": "<p>no table here</p>"}).units.first()
    assert (unit.scale, unit.multiplier) == ("unstated", 1)


def test_amount_rules(spark):
    lines = [("us-gaap_A", [("num", "(1,234.5)")]), ("us-gaap_B", [("nump", "-5")]),
             ("us-gaap_C", [("nump", "12[1]")]), ("us-gaap_D", [("nump", "-")]),
             ("us-gaap_E", [("text", "77")])]
    ex = Extracted(spark, {"p": page("$ in Thousands", ["Dec. 31, 2023"], lines)})
    assert [v for _, _, v in ex.values("p")] == [
        Decimal("-1234.500000"), Decimal("5.000000"), Decimal("121.000000"), None, None
    ]


def test_unless_otherwise_specified_keeps_value(spark):
    html = page("In Thousands, unless otherwise specified", ["Dec. 31, 2023"], [("us-gaap_A", [("nump", "5")])])
    ex = Extracted(spark, {"p": html})
    assert ex.values("p") == [("us-gaap_A", "2023-12-31", Decimal("5.000000"))]
    assert ex.units.first().scale == "mixed"


def test_reject_reasons(spark):
    dates = ["Dec. 31, 2023", "Dec. 31, 2022"]
    pages = {
        "bad_number": page("", dates, [("us-gaap_A", [("nump", "1.2.3")])]),
        "too_many": page("", dates, [("us-gaap_A", [("nump", "1"), ("nump", "2"), ("nump", "3")])]),
        "bad_row": page("", dates, [(None, [("nump", "1")])]),
        "bad_date": page("", ["Fiscal 2023"], [("us-gaap_A", [("nump", "1")])]),
        "empty": page("", dates, []),
        "good": page("", dates, [("us-gaap_A", [("nump", "1")])]),
    }
    ex = Extracted(spark, pages)
    assert ex.reason("bad_number") == "bad_number"
    assert ex.reason("too_many") == "too_many_cells"
    assert ex.reason("bad_row") == "bad_row"
    assert ex.reason("bad_date") == "bad_date"
    assert ex.reason("empty") == "empty"
    assert ex.reason("good") is None


def test_short_line_padded_with_null(spark):
    html = page("", ["Dec. 31, 2023", "Dec. 31, 2022"], [("us-gaap_A", [("nump", "4")])])
    assert [v for _, _, v in Extracted(spark, {"p": html}).values("p")] == [Decimal("4.000000"), None]


def test_rejects_locate_and_fetch(spark):
    ex = Extracted(spark, {"R2.htm": page("", ["Dec. 31, 2023"], [("us-gaap_A", [("nump", "1")])])})
    wanted = spark.createDataFrame(
        [("0000000001", "acc", "balance_sheet"), ("0000000001", "acc", "income_statement"),
         ("0000000001", "acc", "cash_flow_statement")], "cik string, accession string, statement string")
    resolved = spark.createDataFrame(
        [("0000000001", "acc", "balance_sheet", "R2.htm"), ("0000000001", "acc", "income_statement", "R4.htm")],
        "cik string, accession string, statement string, file_name string")
    got = {r.statement: r.reason for r in extract.statement_rejects(
        wanted, resolved, ex.pages, ex.checks).collect()}
    assert got == {"income_statement": "no_page", "cash_flow_statement": "no_report"}


def test_dedup_rows_ignores_concept(spark):
    lines = [("us-gaap_A", [("nump", "1"), ("nump", "2")]), ("us-gaap_B", [("nump", "1"), ("nump", "2")]),
             ("us-gaap_C", [("text", ""), ("text", "")]), ("us-gaap_D", [("text", ""), ("text", "")])]
    ex = Extracted(spark, {"p": page("", ["Dec. 31, 2023", "Dec. 31, 2022"], lines)})
    key = ["cik", "accession", "file_name"]
    kept = {r.concept for r in extract.dedup_statement_rows(ex.aligned, key).collect()}
    assert kept == {"us-gaap_A", "us-gaap_C"}
    by_concept = {r.concept for r in extract.dedup_statement_rows(ex.aligned, key, by_concept=True).collect()}
    assert by_concept == {"us-gaap_A", "us-gaap_B", "us-gaap_C", "us-gaap_D"}


def test_parser_closes_cells_and_rows_implicitly():
    cells = parse_cells("<table><tr><td>a<td>b<tr><th>c</table>")
    assert [(c[0], c[1], c[2], c[5], c[7]) for c in cells] == [
        (0, 0, 0, "td", "a"), (0, 0, 1, "td", "b"), (0, 1, 0, "th", "c")
    ]


def test_parser_nested_table_cells_belong_to_innermost():
    cells = parse_cells("<table><tr><td>out<table><tr><td>in</td></tr></table></td><td>next</td></tr></table>")
    by_text = {c[7]: (c[0], c[1], c[2]) for c in cells}
    assert by_text["in"] == (1, 0, 0)
    assert by_text["next"] == (0, 0, 1)
    assert by_text["outin"] == (0, 0, 0)


def test_parser_entities_classes_and_anchor():
    cells = parse_cells('<table><tr><td class=" pl  custom "><a href="#">A&amp;B&#160;</a></td>'
                        '<td class="pl"><a onclick="go()">x</a><a onclick="no()">y</a></td></tr></table>')
    first, second = cells
    assert first[6] == ["pl", "custom"] and first[7] == "A&B\xa0"
    assert first[10] is None and first[11] is True
    assert second[10] == "go()"


def test_amounts_keep_every_digit_until_scaled(spark):
    cells = spark.createDataFrame([("1", "2", "R2.htm", 0, 0, "num", "1.2345678"), ("1", "2", "R2.htm", 1, 0, "nump", "1.2345678")],
                                  "cik string, accession string, file_name string, row_pos int, col_pos int, "
                                  "cell_class string, raw string")
    units = spark.createDataFrame([("1", "2", "R2.htm", 1000)], "cik string, accession string, file_name string, multiplier int")
    rows = extract.statement_amounts(cells, units).orderBy("row_pos").collect()
    assert [str(r.value) for r in rows] == ["-1234.567800", "1234.567800"]


def test_lines_are_numbered_by_row_whatever_their_anchors(spark):
    def link(concept):
        return f'<td class="pl"><a onclick="show(this, \'defref_{concept}\', window);">x</a></td>'

    html = ("<table><tr>" + link("a_One") + link("a_Other") + '<td class="nump">1</td><td class="num">2</td></tr>'
            '<tr><td class="pl">no link</td><td class="nump">3</td></tr>'
            '<tr><td class="pl"><a>x</a></td>' + link("a_Late") + '<td class="text">4</td></tr>'
            "<tr>" + link("a_Empty") + "</tr></table><table><tr>" + link("a_Last") + '<td class="nump">5</td></tr></table>')
    pages = spark.createDataFrame([("1", "acc", "R1", html), ("1", None, "R2", html)],
                                  "cik string, accession string, file_name string, content string")
    cells = page_cells(pages)
    lines = extract.statement_lines(cells)
    numbers = [(0, "a_One"), (1, None), (2, "a_Empty"), (3, "a_Last")]
    for name in ("R1", "R2"):
        found = lines.filter(F.col("file_name") == name).orderBy("row_pos").collect()
        assert [(line.row_pos, line.concept) for line in found] == numbers
    # A page without an accession number has lines, but its cells belong to no filing.
    found = extract.statement_cells(cells, lines).orderBy("row_pos", "col_pos").collect()
    assert [(c.file_name, c.row_pos, c.col_pos, c.concept, c.raw) for c in found] == [
        ("R1", 0, 0, "a_One", "1"), ("R1", 0, 1, "a_One", "2"), ("R1", 1, 0, None, "4"), ("R1", 3, 0, "a_Last", "5")]
