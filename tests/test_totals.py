"""Totals of made-up statements."""

import time

import numpy as np

from ledgerspark.operators.totals import find_totals, statement_totals
from ledgerspark.plans import jobs


def test_totals_nest_and_allow_for_rounding():
    blank = np.nan
    # Heading, cash, stock, current assets, plant, total assets; the last total is one off by rounding.
    page = np.array([[blank, blank], [10, 7], [5, 5], [15, 12], [20, 30], [36, 42]])
    assert find_totals(page, 1) == [(3, 1, 1), (3, 2, 1), (5, 3, 1), (5, 4, 1)]
    # Revenue less cost is profit; a zero line beside an equal value proves nothing.
    assert find_totals(np.array([[90.0], [60], [30]]), 1) == [(2, 0, 1), (2, 1, -1)]
    assert find_totals(np.array([[90.0], [0], [90]]), 1) == []


def test_pages_that_do_not_add_up_are_found(spark):
    def page(accession, *values):
        return [("1", accession, "10-K", "balance_sheet", row, 0, concept, value, "thousands")
                for row, (concept, value) in enumerate(zip(("Cash", "Stock", "Assets"), values))]

    rows = page("a1", 10, 500, 510) + page("a2", 20, 700, 720) + page("a3", 30, 800, 930)
    table = spark.createDataFrame(rows, "cik string, accession string, form string, statement string, row_pos int, col_pos int, "
                                        "concept string, value long, scale string")
    found = {r.accession: (r.total, [tuple(line) for line in r.lines], r.difference, r.adds_up)
             for r in statement_totals(table).collect()}
    lines = [("Cash", 1), ("Stock", 1)]
    assert found == {"a1": ("Assets", lines, 0, True), "a2": ("Assets", lines, 0, True), "a3": ("Assets", lines, 100, False)}


def test_landed_statements_have_totals(spark, data_root):
    rows = jobs.statement_totals(spark, str(data_root / "sf0.001")).collect()
    assert len({(r.accession, r.statement, r.total) for r in rows}) == len(rows) > 0
    assert any(r.adds_up for r in rows)


def test_totals_of_a_long_page_are_found_quickly():
    values = np.random.default_rng(1).random((600, 4)) * 1e6
    start = time.process_time()
    find_totals(values, 1.0)
    assert time.process_time() - start < 3
