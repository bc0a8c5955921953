"""Stored statement files read with Python's csv module, against the Spark reader and writer."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal, InvalidOperation

import pytest

from ledgerspark.plans import jobs

FOLDERS = ["sf0.01", "odd"]
PATH = re.compile(r"^([^/]+)/([^/]+)/[^/]*_[AQ]_(.+)\.csv$")


def iso_date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    except ValueError:
        return None


def amount(text):
    if text is None or text.strip() == "":
        return None
    try:
        return Decimal(text.strip()).quantize(Decimal("0.000001"))
    except InvalidOperation:
        return None


def stored_rows(files, cik_of):
    out = set()
    for path, content in files:
        m = PATH.match(path)
        ticker, form, name = m.groups() if m else ("", "", "")
        statement = {"cash_flow": "cash_flow_statement"}.get(name, name)
        lines = list(csv.reader(io.StringIO(content, newline="")))
        dates = lines[0][1:] if lines else []
        for line_no, line in enumerate(lines[1:]):
            if not line or (len(line) == 1 and line[0].strip() == ""):
                continue
            label, cells = line[0], line[1:]
            for i, date in enumerate(dates):
                value = amount(cells[i]) if i < len(cells) else None
                out.add((cik_of.get(ticker), ticker, form, statement, line_no, label, label, iso_date(date), value))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_statement_csv_matches_csv_module(spark, data_root, folder):
    where = str(data_root / folder)
    files = [(r.path, r.content) for r in spark.read.parquet(f"{where}/stored_statement_files.parquet").collect()]
    cik_of = {r.ticker: r.cik for r in jobs.ticker_directory(spark, where).collect()}
    expected = stored_rows(files, cik_of)
    got = {tuple(r) for r in jobs.read_statement_csv(spark, where).select(
        "cik", "ticker", "form", "statement", "line_no", "label", "concept", "period_end", "value").collect()}
    assert expected
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_written_files_read_back_to_the_same_rows(spark, data_root, folder):
    where = str(data_root / folder)
    rows = jobs.read_statement_csv(spark, where).collect()
    expected = {}
    for r in rows:
        if r.period_end is not None:
            expected.setdefault((r.ticker, r.form, r.statement), {})[(r.line_no, r.label, r.period_end)] = r.value
    files = {}
    for r in jobs.write_statement_csv(spark, where).collect():
        files.setdefault((r.ticker, r.form, r.statement), []).append((r.line_index, r.line))
    got = {}
    for series, lines in files.items():
        text = "\n".join(line for _, line in sorted(lines))
        parsed = list(csv.reader(io.StringIO(text, newline="")))
        dates = [dt.date.fromisoformat(d) for d in parsed[0][1:]]
        assert dates == sorted(set(dates))
        line_nos = sorted({k[0] for k in expected.get(series, {})})
        for line_no, line in zip(line_nos, parsed[1:]):
            for date, cell in zip(dates, line[1:]):
                got.setdefault(series, {})[(line_no, line[0], date)] = amount(cell) if cell != "" else None
    assert got == expected
