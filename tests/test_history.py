"""Stitching, ordering, labelling, fiscal calendars, CSV round trips and build-if-missing stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.operators import history as hist
from ledgerspark.session import run_dir

STATEMENTS = ("cik string, accession string, form string, statement string, row_pos int, col_pos int, "
              "concept string, period_end date, value decimal(28,6), scale string")
RECENT = "cik string, form string, filing_pos int, rank int, accession string, report_date date"
D22, D21, D20, D19 = dt.date(2022, 12, 31), dt.date(2021, 12, 31), dt.date(2020, 12, 31), dt.date(2019, 12, 31)


def amount(v):
    return None if v is None else Decimal(v)


def rows(accession, form, cells):
    """cells: (row_pos, col_pos, concept, date, value)"""
    return [("c1", accession, form, "balance_sheet", r, c, k, d, amount(v), "thousands") for r, c, k, d, v in cells]


def stitched_from(spark, data, recent):
    fs = spark.createDataFrame(data, STATEMENTS)
    consolidated = hist.consolidate_concepts(hist.cut_quarterly(fs))
    return hist.stitch(consolidated, spark.createDataFrame(recent, RECENT))


def test_consolidate_sums_repeats_and_keeps_all_null(spark):
    fs = spark.createDataFrame(rows("n", "10-K", [(0, 0, "A", D22, "3"), (1, 0, "A", D22, "4"),
                                                  (2, 0, "B", D22, None), (3, 0, "B", D22, None)]), STATEMENTS)
    got = {r.concept: (r.value, r.row_pos) for r in hist.consolidate_concepts(fs).collect()}
    assert got == {"A": (Decimal("7.000000"), 0), "B": (None, 2)}


def test_newest_filing_supplies_whole_column(spark):
    data = rows("new", "10-K", [(0, 0, "A", D22, "11"), (0, 1, "A", D21, "9")])
    data += rows("old", "10-K", [(0, 0, "A", D22, "10"), (1, 0, "B", D22, "5"), (0, 1, "A", D20, "8"),
                                 (1, 1, "B", D20, "4"), (0, 2, "A", D19, "7")])
    recent = [("c1", "10-K", 0, 0, "new", D22), ("c1", "10-K", 3, 1, "old", D21)]
    st = stitched_from(spark, data, recent)
    got = {(r.concept, r.period_end): (r.value, r.accession) for r in st.collect()}
    assert got[("A", D22)] == (Decimal("11.000000"), "new")
    assert ("B", D22) not in got
    assert got[("B", D20)] == (Decimal("4.000000"), "old")
    assert got[("A", D19)] == (Decimal("7.000000"), "old")
    grid = {(r.concept, r.period_end): (r.value, r.filled) for r in hist.complete_grid(st).collect()}
    assert len(grid) == 2 * 4
    assert grid[("B", D22)] == (None, True)
    order = {r.concept: r.line_no for r in hist.order_statement(st).collect()}
    assert order == {"A": 0, "B": 1}


def test_history_fills_lines_with_a_concept_at_every_period(spark):
    def row(concept, date, value, line):
        return "c1", "10-K", "balance_sheet", concept, date, amount(value), "new", 0, line, "thousands"

    stitched = spark.createDataFrame(
        [row("x_A", D22, "1", 0), row(None, D22, "2", 1), row("x_B", D21, "3", 2)],
        "cik string, form string, statement string, concept string, period_end date, value decimal(28,6), "
        "accession string, filing_pos int, row_pos int, scale string")
    labels = spark.createDataFrame([("c1", "A", "Assets"), ("c1", None, "None")], "cik string, concept string, label string")
    history = hist.statement_history(stitched, labels)
    assert history.columns == ["cik", "form", "statement", "concept", "label", "line_no", "period_end", "value", "scale",
                               "accession"]
    # The line without a concept keeps its number but is not part of the history.
    got = {(r.label, r.line_no, r.period_end, r.value) for r in history.collect()}
    assert history.count() == 4 and got == {("Assets", 0, D22, amount("1")), ("Assets", 0, D21, None),
                                            ("x_B", 2, D22, None), ("x_B", 2, D21, amount("3"))}


def test_quarterly_cut_and_repeated_dates(spark):
    q = [(0, 0, "A", D22, "1"), (0, 1, "A", D21, "2"), (0, 2, "A", D22, "30"), (0, 3, "A", D21, "40")]
    data = [("c1", "q1", "10-Q", "income_statement", r, c, k, d, amount(v), "unstated") for r, c, k, d, v in q]
    st = stitched_from(spark, data, [("c1", "10-Q", 0, 0, "q1", D22)])
    assert {(r.period_end, r.value) for r in st.collect()} == {(D22, Decimal("1.000000")), (D21, Decimal("2.000000"))}


def test_missing_statement_in_newer_filing_skips_only_it(spark):
    data = rows("old", "10-Q", [(0, 0, "A", D21, "5")])
    recent = [("c1", "10-Q", 0, 0, "new", D22), ("c1", "10-Q", 1, 1, "old", D21)]
    st = stitched_from(spark, data, recent)
    assert [(r.accession, r.filing_pos) for r in st.collect()] == [("old", 1)]


def test_label_by_name_after_first_underscore(spark):
    st = spark.createDataFrame([("c1", "us-gaap_Assets"), ("c1", "aaa_Assets"), ("c1", "aaa_Rebates"), ("c1", "Plain")],
                               "cik string, concept string")
    labels = spark.createDataFrame([("c1", "Assets", "Total assets"), ("c1", "Plain", None)],
                                   "cik string, concept string, label string")
    got = {r.concept: r.label for r in hist.label_statement(st, labels).collect()}
    assert got == {"us-gaap_Assets": "Total assets", "aaa_Assets": "Total assets", "aaa_Rebates": "aaa_Rebates",
                   "Plain": "Plain"}


def history_rows(spark, labels):
    data = [("c1", "10-K", "income_statement", f"k{i}", lab, i, D22, Decimal("1")) for i, lab in enumerate(labels)]
    return spark.createDataFrame(data, "cik string, form string, statement string, concept string, label string, "
                                       "line_no int, period_end date, value decimal(28,6)")


def test_find_line_item(spark):
    got = hist.find_line_item(history_rows(spark, ["Revenues", "Cost of Revenue", "Revenue from Sales"])).first()
    assert got.line_no == 2
    assert hist.find_line_item(history_rows(spark, ["Revenues", "Cost of Revenue"])).first().line_no == -1
    assert hist.find_line_item(history_rows(spark, ["Cost of Revenue"]), token=-1).first().line_no == 0
    assert hist.find_line_item(history_rows(spark, ["xa", "a.b"]), keyword="a", separator=".").first().line_no == 1


def calendar_for(spark, anchor, quarters):
    data = [("c1", "10-K", "income_statement", anchor)] + [("c1", "10-Q", "income_statement", q) for q in quarters]
    h = spark.createDataFrame(data, "cik string, form string, statement string, period_end date")
    return hist.infer_fiscal_calendar(h).collect()


def test_fiscal_calendar(spark):
    d = dt.date
    got = calendar_for(spark, d(2023, 12, 31), [d(2023, 3, 31), d(2023, 6, 30), d(2023, 9, 30), d(2024, 3, 31)])
    assert [(r.q1, r.q2, r.q3, r.q4) for r in got] == [("03-31", "06-30", "09-30", "12-31")]
    got = calendar_for(spark, d(2023, 9, 30), [d(2022, 12, 31), d(2023, 4, 1), d(2023, 7, 1)])
    assert [(r.q1, r.q2, r.q3, r.q4) for r in got] == [("12-31", "04-01", "07-01", "09-30")]
    assert calendar_for(spark, d(2023, 9, 30), [d(2023, 4, 1), d(2023, 7, 1)]) == []


def test_merge_frequencies_keeps_both_forms(spark):
    data = [("c1", form, "income_statement", "k", "K", 0, D22, Decimal("1")) for form in ("10-K", "10-Q")]
    h = spark.createDataFrame(data, "cik string, form string, statement string, concept string, label string, "
                                    "line_no int, period_end date, value decimal(28,6)")
    assert hist.merge_frequencies(h).count() == 2


# Made up for the test: a stored statement file with a quoted label and blank cells.
STORED = ',2022-12-31,2023-12-31\nRevenues,1779.6,1652.7\n"Selling, general and ""admin""",214.2,\nNet income,,-0.5\n\n'


def test_plain_decimal_format(spark):
    from ledgerspark.functions import plain_decimal

    df = spark.createDataFrame([(Decimal("1234"),), (Decimal("1234.5"),), (Decimal("0.000001"),), (None,)],
                               "v decimal(28,6)")
    assert [r[0] for r in df.select(plain_decimal("v")).collect()] == ["1234.0", "1234.5", "0.000001", None]


def test_refresh_directory(spark):
    from ledgerspark.sources.directory import refresh_directory

    path = run_dir(spark, "directory-test")
    entries = spark.createDataFrame([(0, 1, "AAA", "Alpha")], "entry_pos bigint, cik_str bigint, ticker string, title string")
    newer = spark.createDataFrame([(0, 2, "AAA", "Alpha 2")], "entry_pos bigint, cik_str bigint, ticker string, title string")
    assert refresh_directory(spark, entries, path).first().cik == "0000000001"
    assert refresh_directory(spark, newer, path).first().cik == "0000000001"
    assert refresh_directory(spark, newer, path, update=True).first().cik == "0000000002"
