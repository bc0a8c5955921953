"""Facts resolution, filing selection and report resolution on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators import facts, filings, reports
from ledgerspark.sources import directory, summaries

FLAT = ("cik string, concept string, unit string, unit_pos int, item_pos int, period_start date, "
        "period_end date, value decimal(28,6), accession string, form string")
FILINGS = "cik string, filing_pos int, accession string, form string, report_date date"
LABELS = "cik string, concept string, label string"
END = dt.date(2023, 12, 31)


def fact(pos, value, accession, form, unit="USD", unit_pos=0, start=None, end=END):
    return ("c1", "Revenues", unit, unit_pos, pos, start, end, Decimal(value), accession, form)


def test_annual_mean_of_surviving_values(spark):
    flat = spark.createDataFrame([fact(0, "100", "a1", "10-K"), fact(1, "100", "a2", "10-K"),
                                  fact(2, "110", "a2", "10-K")], FLAT)
    fil = spark.createDataFrame([("c1", 0, "a2", "10-K", END), ("c1", 1, "a1", "10-K", dt.date(2022, 12, 31))], FILINGS)
    labels = spark.createDataFrame([("c1", "Revenues", None)], LABELS)
    row = facts.annual_facts(flat, fil, labels).collect()
    assert [(r.label, r.value) for r in row] == [("Revenues", Decimal("105.000000"))]


def test_value_first_listed_under_other_form_is_lost(spark):
    flat = spark.createDataFrame([fact(0, "100", "e1", "8-K"), fact(1, "100", "k1", "10-K")], FLAT)
    fil = spark.createDataFrame([("c1", 0, "k1", "10-K", END), ("c1", 1, "e1", "8-K", None)], FILINGS)
    labels = spark.createDataFrame([], LABELS)
    assert facts.annual_facts(flat, fil, labels).count() == 0
    kept = facts.annual_facts(flat, fil, labels, dedup_first=False).collect()
    assert [r.value for r in kept] == [Decimal("100.000000")]


def test_quarterly_last_surviving_value(spark):
    flat = spark.createDataFrame([fact(0, "60", "q1", "10-Q"), fact(1, "25", "q1", "10-Q"),
                                  fact(2, "60", "q1", "10-Q")], FLAT)
    fil = spark.createDataFrame([("c1", 0, "q1", "10-Q", END)], FILINGS)
    labels = spark.createDataFrame([("c1", "Revenues", "Sales")], LABELS)
    rows = facts.quarterly_facts(flat, fil, labels).collect()
    assert [(r.label, r.value) for r in rows] == [("Sales", Decimal("25.000000"))]


def test_comparative_passes_both_independent_tests(spark):
    prior = dt.date(2022, 12, 31)
    flat = spark.createDataFrame([fact(0, "5", "k2", "10-K", end=prior), fact(1, "7", "k2", "10-K", end=dt.date(2022, 6, 30))], FLAT)
    fil = spark.createDataFrame([("c1", 0, "k2", "10-K", END), ("c1", 1, "k1", "10-K", prior)], FILINGS)
    got = facts.facts_in_filings(flat, fil, "10-K").collect()
    assert [r.period_end for r in got] == [prior]


def test_filing_selection(spark):
    rows = [("c1", 0, "a0", "10-K/A", END), ("c1", 1, "a1", "8-K", None), ("c1", 2, "a2", "10-K", dt.date(2022, 12, 31))]
    rows += [("c1", 3 + i, f"k{i}", "10-K", dt.date(2021 - i, 12, 31)) for i in range(12)]
    idx = spark.createDataFrame(rows, FILINGS)
    periodic = filings.filings_by_form(idx)
    assert {r.form for r in periodic.collect()} == {"10-K"}
    latest = filings.latest_filing(periodic).first()
    assert latest.accession == "a2"
    recent = filings.recent_filings(periodic).collect()
    assert len(recent) == 11 and max(r.rank for r in recent) == 10


def test_ticker_directory_last_entry_wins(spark):
    entries = spark.createDataFrame([(0, 1, "AAA", "Alpha"), (1, 2, "AAA", "Alpha Corp"), (2, 12345678901, "B-WT", "Beta")],
                                    "entry_pos bigint, cik_str bigint, ticker string, title string")
    got = {r.ticker: (r.cik, r.name) for r in directory.ticker_directory(entries).collect()}
    assert got == {"AAA": ("0000000002", "Alpha Corp"), "B-WT": ("12345678901", "Beta")}
    requests = spark.createDataFrame([(0, "aaa", "10-k"), (1, "ZZZ", "8-K"), (2, " AAA", None)],
                                     "request_id bigint, ticker string, form string")
    res = {r.request_id: (r.cik, r.form_norm) for r in filings.resolve_tickers(requests, directory.ticker_directory(entries)).collect()}
    assert res == {0: ("0000000002", "10-K"), 1: (None, None), 2: (None, None)}


def summary(*reports_xml):
    return "<FilingSummary><MyReports>" + "".join(reports_xml) + "</MyReports></FilingSummary>"


def report(short, long, html=None, xml=None):
    parts = []
    if html is not None:
        parts.append(f"<HtmlFileName>{html}</HtmlFileName>")
    if xml is not None:
        parts.append(f"<XmlFileName>{xml}</XmlFileName>")
    if long is not None:
        parts.append(f"<LongName>{long}</LongName>")
    if short is not None:
        parts.append(f"<ShortName>{short}</ShortName>")
    return "<Report>" + "".join(parts) + "</Report>"


ALIASES = [("balance_sheet", 0, "balance sheets"), ("balance_sheet", 1, "balance sheet"),
           ("balance_sheet", 2, "consolidated balance sheets"), ("income_statement", 0, "statements of operations"),
           ("revenue", 0, "revenue"), ("segment", 0, "segments")]


def test_report_resolution(spark):
    xml = summary(
        report("Consolidated Balance Sheets", "0002 - Statement - Consolidated Balance Sheets", html="R2.htm"),
        report("Balance Sheet", "0003 - Statement - Balance Sheet", html="R3.htm"),
        report("Statements of Operations", "0004 - Statement - Statements of Operations", html="R4.htm"),
        report("Statements of Operations", "0005 - Statement - Statements of Operations", html="R5.htm"),
        report("Revenue", "0009 - Disclosure - Revenue", xml="R9.xml"),
        report("Segments", "0010 - Disclosure - Segments", html=""),
        report("Cash Flows", "0006 - statement - Cash Flows", html="R6.htm"),
    )
    sums = spark.createDataFrame([("c1", "acc", xml), ("c1", "acc", xml)], "cik string, accession string, summary_xml string")
    index = summaries.report_index(sums)
    assert index.count() == 7
    assert {r.report_pos: r.file_name for r in index.collect()}[5] == ""
    stmt = reports.statement_reports(index)
    assert {r.title for r in stmt.collect()} == {"consolidated balance sheets", "balance sheet", "statements of operations"}
    aliases = spark.createDataFrame(ALIASES, "statement string, priority int, title string")
    got = {r.statement: r.file_name for r in reports.resolve_statement(stmt, aliases).collect()}
    assert got == {"balance_sheet": "R3.htm", "income_statement": "R5.htm"}
    notes = {r.statement: r.file_name for r in reports.resolve_disclosure(index, aliases).collect()}
    assert notes == {"revenue": "R9.xml"}


def test_report_titles_keep_white_space(spark):
    xml = summary(report("Balance Sheet ", "0002 - Statement - Balance Sheet", html="R2.htm"))
    sums = spark.createDataFrame([("c1", "acc", xml)], "cik string, accession string, summary_xml string")
    assert summaries.report_index(sums).first().title == "balance sheet "


def test_pivot_over_caller_dates(spark):
    long = spark.createDataFrame([("c1", "A", "A", END, Decimal("1")), ("c1", "A", "A", dt.date(2022, 12, 31), Decimal("2"))],
                                 "cik string, concept string, label string, period_end date, value decimal(28,6)")
    wide = facts.pivot_by_date(long, [END, dt.date(2021, 12, 31)])
    assert wide.columns == ["cik", "concept", "label", "2021-12-31", "2023-12-31"]
    row = wide.first()
    assert row["2023-12-31"] == Decimal("1.000000") and row["2021-12-31"] is None


def test_results_survive_repartitioning(spark, data_root):
    from ledgerspark.plans import jobs

    folder = str(data_root / "sf0.001")
    base = sorted(map(tuple, jobs.annual_facts(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = sorted(map(tuple, jobs.annual_facts(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again


def test_no_python_outside_page_parse(spark, data_root):
    from ledgerspark.plans import jobs

    plan = jobs.annual_facts(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_facts_are_the_same_without_the_filing_broadcast(spark, data_root, monkeypatch):
    from ledgerspark.plans import jobs

    where = str(data_root / "odd")

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    broadcast = [rows(jobs.annual_facts(spark, where)), rows(jobs.quarterly_facts(spark, where))]
    monkeypatch.setattr(facts, "FILINGS_BROADCAST_ROWS", 0)
    assert [rows(jobs.annual_facts(spark, where)), rows(jobs.quarterly_facts(spark, where))] == broadcast


@pytest.mark.parametrize("name", ["annual_facts", "quarterly_facts"])
def test_wide_facts_hold_every_long_value(spark, data_root, name):
    from ledgerspark.plans import jobs

    where = str(data_root / "odd")
    long = getattr(jobs, name)(spark, where).collect()
    expected = {(r.cik, r.concept, r.label, r.period_end): r.value for r in long if r.value is not None}
    mapped = getattr(jobs, f"{name}_wide")(spark, where).collect()
    assert {(r.cik, r.concept, r.label, d): v for r in mapped for d, v in r["values"].items() if v is not None} == expected
    dates = sorted({r.period_end for r in long})[-3:]
    wide = getattr(jobs, f"{name}_wide")(spark, where, dates)
    assert wide.columns == ["cik", "concept", "label"] + [d.isoformat() for d in dates]
    assert {(r.cik, r.concept, r.label, d): r[d.isoformat()] for r in wide.collect() for d in dates
            if r[d.isoformat()] is not None} == {k: v for k, v in expected.items() if k[3] in dates}
    assert len(mapped) == len({(r.cik, r.concept, r.label) for r in long})


def test_reports_are_listed_at_any_depth(spark):
    from ledgerspark.sources.summaries import report_index

    # A made-up summary with a report inside, beside and below MyReports.
    xml = ("<FilingSummary><Report><ShortName>A &amp; B </ShortName></Report><MyReports><Report instance='x'>"
           "<HtmlFileName>R2.htm</HtmlFileName><ShortName>Two</ShortName></Report><Group><Report><XmlFileName>R3.xml"
           "</XmlFileName></Report></Group></MyReports><ReportFormat>n</ReportFormat></FilingSummary>")
    rows = report_index(spark.createDataFrame([("1", "2", xml)], "cik string, accession string, summary_xml string"))
    assert [(r.report_pos, r.title, r.file_name) for r in rows.orderBy("report_pos").collect()] == [
        (0, "a & b ", ""), (1, "two", "R2.htm"), (2, None, "R3.xml")]


def test_report_index_counts_every_report_element(spark):
    # Made-up summary: an empty element with attributes, a quoted '>' and reports in a comment.
    xml = ('<FilingSummary><MyReports><!-- <Report><ShortName>Old</ShortName></Report> --><Report i="1"/>'
           '<Report i="a>b/"><ShortName>Balance Sheet</ShortName><HtmlFileName>R2.htm</HtmlFileName></Report>'
           '<Report ><ShortName>Other</ShortName></Report></MyReports></FilingSummary>')
    rows = summaries.report_index(spark.createDataFrame(
        [("1", "2", xml)], "cik string, accession string, summary_xml string")).orderBy("report_pos").collect()
    assert [(r.report_pos, r.title, r.file_name) for r in rows] == [
        (0, None, ""), (1, "balance sheet", "R2.htm"), (2, "other", "")]
