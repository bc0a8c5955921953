"""Physical plans keep to the shape these jobs are designed for, and results do not depend on partitioning.

No job plans a Cartesian product or a nested-loop join, no window or
aggregate funnels all rows into a single partition, and Python runs only
where pages are turned into cells.
"""

from __future__ import annotations

import re

import pytest

from ledgerspark.plans import jobs

PAGE_JOBS = {"page_cells"}
CHECKED = ["annual_facts", "quarterly_facts", "annual_facts_last", "facts_in_filings", "recent_filings",
           "latest_filing", "resolve_statement", "resolve_disclosure", "page_cells", "filing_statements",
           "statement_history", "requested_statement_history", "infer_fiscal_calendar", "income_timeline",
           "read_statement_csv", "ticker_directory", "resolve_tickers"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan)
    has_python = "MapInArrow" in plan or "ArrowEvalPython" in plan or "BatchEvalPython" in plan
    assert has_python == (name in PAGE_JOBS)


def test_fact_scans_are_pruned_and_filtered(spark, data_root):
    plan = plan_of(jobs.annual_facts(spark, str(data_root / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "xbrl_facts" in line]
    assert scans
    for scan in scans:
        assert "EqualTo(taxonomy,us-gaap)" in scan
        assert "entity_name" not in scan and "frame" not in scan


@pytest.mark.parametrize("name", ["annual_facts", "statement_history"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, name):
    where = str(data_root / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, where).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_only_wanted_pages_are_deduplicated_whatever_their_number(spark, data_root, monkeypatch):
    from ledgerspark.sources import pages

    monkeypatch.setattr(pages, "PAGE_KEYS_BROADCAST_ROWS", 0)
    landed = spark.read.parquet(str(data_root / "sf0.001" / "report_pages.parquet"))
    plan = pages.select_pages(spark, landed, landed.limit(3))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_statement_reports_are_parsed_once_and_others_not_at_all(spark):
    from ledgerspark.operators import reports
    from ledgerspark.sources.summaries import report_index

    # A made-up summary: a statement, a note and a statement whose long name spells the word with an entity.
    xml = "<FilingSummary>" + "".join(
        f"<Report><HtmlFileName>R{i}.htm</HtmlFileName><LongName>{name}</LongName><ShortName>{i}</ShortName></Report>"
        for i, name in enumerate(["1 - Statement - A", "2 - Disclosure - B", "3 - &#83;tatement - C"])) + "</FilingSummary>"
    summaries = spark.createDataFrame([("1", "2", xml)], "cik string, accession string, summary_xml string")
    listed = report_index(summaries, reports.STATEMENT_WORD)
    assert [row.report_pos for row in listed.orderBy("report_pos").collect()] == [0, 2]
    found = reports.statement_reports(listed)
    assert plan_of(found).count("from_xml(") == 1
    assert sorted(row.file_name for row in found.collect()) == ["R0.htm", "R2.htm"]


def test_digits_of_value_cells_are_read_once(spark):
    from ledgerspark.functions import html_cells
    from ledgerspark.operators import extract

    plan = plan_of(extract.statement_pages(spark.createDataFrame([], html_cells.ROW_DDL)))
    assert plan.count("[^0-9.]") == 1


def test_value_cells_meet_their_lines_in_three_shuffles(spark):
    from ledgerspark.functions import html_cells
    from ledgerspark.operators import extract

    cells = spark.createDataFrame([], html_cells.CELL_DDL)
    plan = plan_of(extract.statement_cells(cells, extract.statement_lines(cells)))
    # Anchors by page; then lines and values by table row, where values are numbered too.
    assert plan.count("Exchange hashpartitioning") == 3


def test_statement_rows_are_shuffled_once_until_they_are_stitched(spark, data_root, monkeypatch):
    from ledgerspark.plans import filing_data

    plans, write = {}, filing_data.materialize

    def watched(spark, df, name):
        plans[name] = plan_of(df)
        return write(spark, df, name)

    monkeypatch.setattr(filing_data, "materialize", watched)
    filing_data.FilingData(spark, str(data_root / "sf0.001")).history_parts()
    assert plans["stitched"].count("Exchange hashpartitioning") == 1


def test_history_rows_are_shuffled_only_to_fill_the_grid(spark):
    from ledgerspark.operators import history

    stitched = spark.createDataFrame([], "cik string, form string, statement string, concept string, period_end date, "
                                         "value decimal(28,6), accession string, filing_pos int, row_pos int, scale string")
    labels = spark.createDataFrame([], "cik string, concept string, label string")
    plan = history.statement_history(stitched, labels)._jdf.queryExecution().optimizedPlan().toString()
    # The grid's own join is outermost, so labels and line numbers joined single lines before it.
    assert re.search(r"\bJoin (\w+)", plan)[1] == "LeftOuter"
