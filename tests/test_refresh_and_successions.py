"""Refreshed statement files and renamed lines, against plain-Python rebuilds and small made-up statements."""

from __future__ import annotations

from collections import defaultdict

import pytest
from ledgerspark.operators.successions import concept_successions
from ledgerspark.plans import jobs

FOLDERS = ["sf0.01", "odd"]
ROW = ["cik", "ticker", "form", "statement", "line_no", "label", "period_end", "value"]


def plain_successions(cells):
    series = defaultdict(lambda: defaultdict(list))
    for cik, form, statement, accession, filing_pos, concept, end, value in cells:
        series[cik, form, statement][concept].append((filing_pos, accession, end, value))
    out = set()
    for key, concepts in series.items():
        matches = {}
        for old, mine in concepts.items():
            for new, theirs in concepts.items():
                if max(c[0] for c in theirs) < min(c[0] for c in mine):
                    dates = {end for _, _, end, value in mine if value and any(
                        end == e and value == v for _, _, e, v in theirs)}
                    if dates:
                        matches[old, new] = len(dates)
        for old, mine in concepts.items():
            best = max((n for (o, _), n in matches.items() if o == old), default=None)
            found = [new for (o, new), n in matches.items() if o == old and n == best]
            if len(found) == 1 and any(new == found[0] and o != old and n >= best for (o, new), n in matches.items()):
                found = []
            chosen = (found[0], best) if len(found) == 1 else (None, None)
            out.add((*key, old, max(mine)[1], min(mine)[1], *chosen))
    return out


def test_renamed_lines_are_continued(spark):
    # Made-up filings, newest first. Sales becomes Revenue; Cost and Loss look alike, so neither has a successor.
    cells = [("1", "10-K", "income", "a3", 0, "Revenue", "2023-12-31", 30), ("1", "10-K", "income", "a3", 0, "Revenue", "2022-12-31", 20),
             ("1", "10-K", "income", "a2", 1, "Sales", "2022-12-31", 20), ("1", "10-K", "income", "a2", 1, "Sales", "2021-12-31", 10),
             ("1", "10-K", "income", "a2", 1, "Cost", "2022-12-31", 5), ("1", "10-K", "income", "a2", 1, "Loss", "2022-12-31", 5),
             ("1", "10-K", "income", "a3", 0, "Expense", "2022-12-31", 5), ("1", "10-K", "income", "a3", 0, "Nothing", "2022-12-31", 0),
             ("1", "10-K", "income", "a2", 1, "None", "2022-12-31", 0), ("2", "10-K", "income", "b1", 0, "Sales", "2022-12-31", 20)]
    table = spark.createDataFrame(cells, "cik string, form string, statement string, accession string, filing_pos int, "
                                         "concept string, period_end string, value long")
    found = {tuple(r) for r in concept_successions(table).collect()}
    assert found == plain_successions(cells)
    assert ("1", "10-K", "income", "Sales", "a2", "a2", "Revenue", 1) in found
    assert ("1", "10-K", "income", "Cost", "a2", "a2", None, None) in found


@pytest.mark.parametrize("folder", FOLDERS)
def test_successions_match_plain_rebuild(spark, data_root, folder):
    where = str(data_root / folder)
    filings = {(r.cik, r.accession): (r.form, r.filing_pos) for r in jobs.filings_by_form(spark, where).collect()}
    cells = []
    for r in jobs.align_periods(spark, where).collect():
        form, filing_pos = filings.get((r.cik, r.accession), (None, None))
        if r.value is not None and (form == "10-K" or (form == "10-Q" and r.col_pos < 2)):
            cells.append((r.cik, form, r.statement, r.accession, filing_pos, r.concept, r.period_end, r.value))
    found = {tuple(r) for r in jobs.concept_successions(spark, where).collect()}
    assert found == plain_successions(cells)
