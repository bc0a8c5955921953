"""Statement extraction of the landed pages against a plain-Python rebuild of its rules.

Each located statement page is parsed with the cell parser, then lines,
value cells, dates, units, signed amounts, the reject reason, date
alignment and line deduplication are worked out page by page with lists
and dictionaries, and compared with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerspark.functions.html_cells import CELL_FIELDS, parse_cells
from ledgerspark.plans import jobs

FOLDERS = ["sf0.001", "odd"]
NAMES = [name for name, _ in CELL_FIELDS]
STATEMENTS = ("balance_sheet", "income_statement", "cash_flow_statement")
VALUE_CLASSES = ("text", "nump", "num")


def header_date(raw):
    text = raw.replace(".", "")
    text = re.sub(r"^([A-Za-z]{3})[A-Za-z]*", r"\1", text)
    try:
        return dt.datetime.strptime(text, "%b %d, %Y").date()
    except ValueError:
        return None


def concept_of(onclick):
    if onclick is None:
        return None
    return onclick.split("defref_")[-1].split("',")[0]


def extract_page(content, dedup="vector"):
    """(reason, rows) of one page; rows are (row_pos, col_pos, concept, period_end, value, scale).

    ``dedup`` drops lines repeating an earlier line's values ('vector'), its
    concept and values ('concept'), or nothing (None).
    """
    cells = [dict(zip(NAMES, c)) for c in parse_cells(content)]
    by_row = {}
    for c in cells:
        by_row.setdefault((c["table_pos"], c["row_pos"]), []).append(c)
    lines = []
    for key, row in by_row.items():
        anchors = [c for c in row if c["tag"] == "td" and "pl" in c["classes"] and c["has_anchor"]]
        if anchors:
            first = min(anchors, key=lambda c: c["cell_seq"])
            lines.append((min(c["row_seq"] for c in anchors), key, first["onclick"]))
    lines.sort()
    values = {}
    for row_pos, (_, key, onclick) in enumerate(lines):
        tds = sorted((c for c in by_row[key] if c["tag"] == "td" and set(c["classes"]) & set(VALUE_CLASSES)),
                     key=lambda c: c["cell_seq"])
        for col_pos, c in enumerate(tds):
            kind = "text" if "text" in c["classes"] else "nump" if "nump" in c["classes"] else "num"
            values[(row_pos, col_pos)] = (concept_of(onclick), kind, c["text"])
    dates = [header_date(c["div_string"]) for c in sorted(cells, key=lambda c: c["cell_seq"])
             if c["tag"] == "th" and "th" in c["classes"] and c["div_string"]]
    heads = sorted((c for c in cells if c["tag"] == "th" and c["table_pos"] == 0), key=lambda c: c["cell_seq"])
    head = heads[0]["text"] if heads else ""
    thousands, millions = "in Thousands" in head, "in Millions" in head
    if (thousands and millions) or "unless otherwise specified" in head:
        scale = "mixed"
    else:
        scale = "thousands" if thousands else "millions" if millions else "unstated"
    multiplier = 1 if thousands else 1000 if millions else 1
    amounts, bad_number = {}, False
    for key, (_, kind, raw) in values.items():
        digits = re.sub(r"[^0-9.]", "", raw)
        bad = kind != "text" and digits.count(".") > 1
        bad_number |= bad
        if kind == "text" or digits == "" or bad:
            amounts[key] = None
        else:
            number = Decimal(digits) * (1 if kind == "nump" else -1) * multiplier
            amounts[key] = number.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    widest = max((col + 1 for _, col in values), default=0)
    if any(d is None for d in dates):
        return "bad_date", []
    if any(onclick is None for _, _, onclick in lines):
        return "bad_row", []
    if bad_number:
        return "bad_number", []
    if widest > len(dates):
        return "too_many_cells", []
    if not values:
        return "empty", []
    rows_with_cells = sorted({r for r, _ in values})
    vectors, kept = set(), []
    for r in rows_with_cells:
        concept = concept_of(lines[r][2])
        vector = tuple(amounts.get((r, col)) for col in range(len(dates)))
        seen = (concept, vector) if dedup == "concept" else vector
        if dedup and seen in vectors:
            continue
        vectors.add(seen)
        kept += [(r, col, concept, dates[col], amounts.get((r, col)), scale) for col in range(len(dates))]
    return None, kept


@pytest.mark.parametrize("folder", FOLDERS)
def test_filing_statements_match_brute_force(spark, data_root, folder):
    where = str(data_root / folder)
    filings = {(r.cik, r.accession): r.form for r in jobs.filings_by_form(spark, where).collect()}
    located = {(r.cik, r.accession, r.statement): r.file_name for r in jobs.resolve_statement(spark, where).collect()}
    pages = {}
    for r in spark.read.parquet(f"{where}/report_pages.parquet").collect():
        pages[(r.cik, r.accession, r.file_name)] = r.content
    expected_rows, expected_rejects = set(), set()
    for (cik, accession), form in filings.items():
        for statement in STATEMENTS:
            file_name = located.get((cik, accession, statement))
            if file_name is None:
                expected_rejects.add((cik, accession, statement, "no_report"))
                continue
            if (cik, accession, file_name) not in pages:
                expected_rejects.add((cik, accession, statement, "no_page"))
                continue
            reason, rows = extract_page(pages[(cik, accession, file_name)])
            if reason:
                expected_rejects.add((cik, accession, statement, reason))
            expected_rows |= {(cik, accession, form, statement) + row for row in rows}
    got_rows = {tuple(r) for r in jobs.filing_statements(spark, where).select(
        "cik", "accession", "form", "statement", "row_pos", "col_pos", "concept", "period_end", "value", "scale"
    ).collect()}
    got_rejects = {tuple(r) for r in jobs.statement_rejects(spark, where).collect()}
    assert expected_rows
    assert got_rejects == expected_rejects
    assert got_rows == expected_rows


def test_large_key_sets_select_the_same_pages(spark, data_root, monkeypatch):
    from ledgerspark.sources import pages as pages_src

    where = str(data_root / "odd")
    statements = jobs.filing_statements(spark, where).collect()
    monkeypatch.setattr(pages_src, "PAGE_KEYS_BROADCAST_ROWS", 0)
    assert sorted(map(tuple, jobs.filing_statements(spark, where).collect()), key=repr) == sorted(
        map(tuple, statements), key=repr)


def expected_statements(spark, where, dedup="vector", only=None, attached=False):
    """Rows of 10-K and 10-Q filings, or of every filing with an attached page."""
    filings = {(r.cik, r.accession): r.form for r in jobs.filings_by_form(spark, where).collect()}
    if attached:
        filings = {(r.cik, r.accession): None for r in jobs.attach_pages(spark, where).select("cik", "accession").collect()}
    located = {(r.cik, r.accession, r.statement): r.file_name for r in jobs.resolve_statement(spark, where).collect()}
    pages = {(r.cik, r.accession, r.file_name): r.content
             for r in spark.read.parquet(f"{where}/report_pages.parquet").collect()}
    out = set()
    for (cik, accession), form in filings.items():
        if only is not None and (cik, accession) not in only:
            continue
        for statement in STATEMENTS:
            key = (cik, accession, located.get((cik, accession, statement)))
            if key in pages:
                _, rows = extract_page(pages[key], dedup)
                out |= {(cik, accession, form, statement) + row for row in rows}
    return out


def test_alignment_dedup_variants_and_latest_statements(spark, data_root):
    where = str(data_root / "odd")
    columns = ["cik", "accession", "statement", "row_pos", "col_pos", "concept", "period_end", "value", "scale"]

    def without_form(rows):
        return {r[:2] + r[3:] for r in rows}

    assert {tuple(r) for r in jobs.align_periods(spark, where).select(*columns).collect()} == without_form(
        expected_statements(spark, where, dedup=None, attached=True))
    assert {tuple(r) for r in jobs.dedup_statement_rows_by_concept(spark, where).select(*columns).collect()} == (
        without_form(expected_statements(spark, where, dedup="concept", attached=True)))
    assert {tuple(r) for r in jobs.dedup_statement_rows(spark, where).select(*columns).collect()} == without_form(
        expected_statements(spark, where, attached=True))
    latest = {(r.cik, r.accession) for r in jobs.latest_filing(spark, where).collect()}
    got = {tuple(r) for r in jobs.latest_statements(spark, where).select(
        "cik", "accession", "form", "statement", "row_pos", "col_pos", "concept", "period_end", "value", "scale"
    ).collect()}
    assert got == expected_statements(spark, where, only=latest)
