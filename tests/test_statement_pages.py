"""A page's own row gives what rules over the whole cell table give."""

from pyspark.sql import functions as F

from ledgerspark.operators import extract
from ledgerspark.sources.pages import page_cells, page_rows

PAGE = ["cik", "accession", "file_name"]


def statement(*rows: str, dates=("Dec. 31, 2023", "Dec. 31, 2022"), unit="$ in Thousands") -> str:
    """A made-up statement page."""
    heads = "".join(f'<th class="th"><div>{date}</div></th>' for date in dates)
    return f'<table><tr><th class="tl"><div>Title<br>{unit}</div></th>{heads}</tr>{"".join(rows)}</table>'


def line(concept: str, *values: str, anchor='onclick="show(this, \'defref_{}\', window );"') -> str:
    cells = "".join(f'<td class="{"num" if "(" in value else "nump"}">{value}<span></span></td>' for value in values)
    return f'<tr><td class="pl"><a {anchor.format(concept)}>{concept}</a></td>{cells}</tr>'


PAGES = {
    "plain": statement(line("a_A", "1", "2"), line("a_Heading"), line("a_B", "(3)"), line("a_C", "1", "2"), line("a_A", "1", "2")),
    "blank": statement(line("a_A", "", "2"), line("a_B", "", "2"), '<tr><td class="pl"><a onclick="x">A</a></td><td class="text">7</td></tr>'),
    "nested": statement('<tr><td class="pl"><a onclick="defref_a_A\',">A</a></td><td class="nump">1<table><tr>'
                        '<th class="th"><div>Dec. 31, 2021</div></th><td class="nump">5</td></tr></table></td>'
                        '<td class="nump">2</td><th class="th"><div>Dec. 31, 2020</div></th></tr>', unit="$ in Millions"),
    "date": statement(line("a_A", "1"), dates=["soon"]), "row": statement(line("a_A", "1", anchor='class="a"')),
    "number": statement(line("a_A", "1.2.3")), "many": statement(line("a_A", "1", "2", "3")), "none": "", "text": "<p>no table</p>",
}


def test_page_rows_give_what_the_cell_table_gives(spark):
    pages = spark.createDataFrame([("1", "a", name, html) for name, html in PAGES.items()],
                                  "cik string, accession string, file_name string, content string")
    cells, keys = page_cells(pages).cache(), pages.select(*PAGE)
    lines, periods, units = extract.statement_lines(cells), extract.statement_periods(cells), extract.statement_units(cells, keys)
    values = extract.statement_cells(cells, lines)
    amounts = extract.statement_amounts(values, units)
    checks = extract.page_checks(lines, values, periods, amounts, keys)
    found = extract.statement_pages(page_rows(pages)).cache()
    reasons = {row.file_name: row.reason for row in found.collect()}
    assert reasons == {row.file_name: row.reason for row in checks.collect()}
    assert set(reasons.values()) == {None, "bad_date", "bad_row", "bad_number", "too_many_cells", "empty"}

    passing = found.filter("reason is null")
    aligned = extract.align_periods(values, periods, amounts, units).join(passing.select(*PAGE), PAGE)
    columns = [*PAGE, "row_pos", "col_pos", "concept", "period_end", "value", "scale"]

    def rows(table):
        return sorted(map(tuple, table.select(*columns).collect()), key=repr)

    assert rows(extract.statement_rows(passing, *PAGE)) == rows(aligned)
    for by_concept in (False, True):
        kept = passing.withColumn("lines", extract.without_repeats(F.col("lines"), by_concept))
        expected = rows(extract.dedup_statement_rows(aligned, PAGE, by_concept))
        assert rows(extract.statement_rows(kept, *PAGE)) == expected != rows(aligned)
