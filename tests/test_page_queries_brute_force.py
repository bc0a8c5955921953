"""Page-level queries over every landed page against plain-Python rules applied page by page."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerspark.functions.html_cells import CELL_FIELDS, parse_cells
from ledgerspark.plans import jobs
from test_extract_brute_force import VALUE_CLASSES, concept_of, header_date

FOLDERS = ["sf0.001", "odd"]
NAMES = [name for name, _ in CELL_FIELDS]


def landed_pages(spark, where):
    return {(r.cik, r.accession, r.file_name): r.content
            for r in spark.read.parquet(f"{where}/report_pages.parquet").collect()}


def page_rules(content):
    """statement_cells, statement_periods, statement_units and statement_amounts rows of one page."""
    cells = [dict(zip(NAMES, c)) for c in parse_cells(content)]
    rows = {}
    for c in cells:
        rows.setdefault((c["table_pos"], c["row_pos"]), []).append(c)
    lines = []
    for key, row in rows.items():
        anchors = [c for c in row if c["tag"] == "td" and "pl" in c["classes"] and c["has_anchor"]]
        if anchors:
            first = min(anchors, key=lambda c: c["cell_seq"])
            lines.append((min(c["row_seq"] for c in anchors), key, concept_of(first["onclick"])))
    lines.sort()
    line_cells = []
    for row_pos, (_, key, concept) in enumerate(lines):
        tds = sorted((c for c in rows[key] if c["tag"] == "td" and set(c["classes"]) & set(VALUE_CLASSES)),
                     key=lambda c: c["cell_seq"])
        for col_pos, c in enumerate(tds):
            kind = "text" if "text" in c["classes"] else "nump" if "nump" in c["classes"] else "num"
            line_cells.append((row_pos, col_pos, concept, kind, c["text"]))
    dated = [c for c in sorted(cells, key=lambda c: c["cell_seq"])
             if c["tag"] == "th" and "th" in c["classes"] and c["div_string"]]
    periods = [(i, c["div_string"], header_date(c["div_string"])) for i, c in enumerate(dated)]
    heads = sorted((c for c in cells if c["tag"] == "th" and c["table_pos"] == 0), key=lambda c: c["cell_seq"])
    head = heads[0]["text"] if heads else ""
    thousands, millions = "in Thousands" in head, "in Millions" in head
    multiplier = 1 if thousands else 1000 if millions else 1
    if (thousands and millions) or "unless otherwise specified" in head:
        scale = "mixed"
    else:
        scale = "thousands" if thousands else "millions" if millions else "unstated"
    amounts = []
    for row_pos, col_pos, _, kind, raw in line_cells:
        digits = re.sub(r"[^0-9.]", "", raw)
        bad = kind != "text" and digits.count(".") > 1
        value = None
        if not (kind == "text" or digits == "" or bad):
            value = (Decimal(digits) * (1 if kind == "nump" else -1) * multiplier).quantize(
                Decimal("0.000001"), rounding=ROUND_HALF_UP)
        amounts.append((row_pos, col_pos, value, bad))
    return line_cells, periods, (scale, multiplier), amounts


def as_set(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_rules_over_every_landed_page(spark, data_root, folder):
    where = str(data_root / folder)
    cells, periods, units, amounts = set(), set(), set(), set()
    for key, content in landed_pages(spark, where).items():
        page_cells, page_periods, page_unit, page_amounts = page_rules(content)
        cells |= {key + row for row in page_cells}
        periods |= {key + row for row in page_periods}
        units.add(key + page_unit)
        amounts |= {key + row for row in page_amounts}
    page = ("cik", "accession", "file_name")
    assert as_set(jobs.statement_cells(spark, where), *page, "row_pos", "col_pos", "concept", "cell_class", "raw") == cells
    assert as_set(jobs.statement_periods(spark, where), *page, "col_pos", "raw", "period_end") == periods
    assert as_set(jobs.statement_units(spark, where), *page, "scale", "multiplier") == units
    assert as_set(jobs.statement_amounts(spark, where), *page, "row_pos", "col_pos", "value", "bad") == amounts


@pytest.mark.parametrize("folder", FOLDERS)
def test_attached_pages_and_note_cells(spark, data_root, folder):
    where = str(data_root / folder)
    pages = landed_pages(spark, where)
    resolved = jobs.resolve_statement(spark, where).collect() + jobs.resolve_disclosure(spark, where).collect()
    expected = {(r.cik, r.accession, r.statement, r.file_name, pages[(r.cik, r.accession, r.file_name)])
                for r in resolved if (r.cik, r.accession, r.file_name) in pages}
    assert as_set(jobs.attach_pages(spark, where), "cik", "accession", "statement", "file_name", "content") == expected

    periodic = {(r.cik, r.accession) for r in jobs.filings_by_form(spark, where).collect()}
    notes = {"revenue": set(), "segment": set()}
    for r in resolved:
        key = (r.cik, r.accession, r.file_name)
        if r.statement in notes and (r.cik, r.accession) in periodic and key in pages:
            for c in parse_cells(pages[key]):
                cell = dict(zip(NAMES, c))
                notes[r.statement].add((r.cik, r.accession, cell["table_pos"], cell["row_pos"], cell["cell_pos"],
                                        cell["tag"], cell["text"]))
    got_revenue = as_set(jobs.revenue_cells(spark, where), "cik", "accession", "table_pos", "row_pos", "cell_pos",
                         "tag", "text")
    got_segment = as_set(jobs.segment_headers(spark, where), "cik", "accession", "table_pos", "row_pos", "cell_pos",
                         "text")
    assert notes["revenue"] and got_revenue == notes["revenue"]
    assert got_segment == {row[:5] + row[6:] for row in notes["segment"] if row[5] == "th"}
