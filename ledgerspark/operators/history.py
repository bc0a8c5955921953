"""Stitching successive filings into labelled statement histories.

A series is (cik, form, statement). Each period_end of a series takes its
whole column from the newest filing that shows it; older filings never fill
its gaps. Windows are keyed by series and period, so one company's history
spreads over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import AMOUNT, after_first_underscore

SERIES = ["cik", "form", "statement"]
QUARTERLY_COLUMNS = 2


def leading_periods(statements: DataFrame, n_columns: int = QUARTERLY_COLUMNS) -> DataFrame:
    """10-Q rows cut to the first ``n_columns`` date columns (the three-month pair)."""
    return statements.filter((F.col("form") == "10-Q") & (F.col("col_pos") < n_columns))


def cut_quarterly(statements: DataFrame, n_columns: int = QUARTERLY_COLUMNS) -> DataFrame:
    """All rows, with 10-Q rows cut to their leading date columns."""
    return statements.filter((F.col("form") != "10-Q") | (F.col("col_pos") < n_columns))


def consolidate_concepts(statements: DataFrame) -> DataFrame:
    """Sum lines that repeat a concept within one filing's statement, per date column.

    All-null sums stay null; row_pos is the least among the summed lines.
    """
    return statements.groupBy("cik", "accession", "form", "statement", "concept", "col_pos").agg(
        F.sum("value").cast(AMOUNT).alias("value"),
        F.min("row_pos").alias("row_pos"),
        F.first("period_end").alias("period_end"),
        F.first("scale").alias("scale"),
    )


def stitch(consolidated: DataFrame, recent: DataFrame) -> DataFrame:
    """Per (cik, form, statement, period_end), keep the column of least (filing_pos, col_pos).

    ``recent`` limits the filings (recent_filings); a filing without the
    statement contributes nothing, so older ones supply its dates.
    """
    rows = consolidated.join(recent.select("cik", "form", "accession", "filing_pos"),
                             ["cik", "form", "accession"])
    w = Window.partitionBy("cik", "form", "statement", "period_end").orderBy("filing_pos", "col_pos")
    return rows.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).select(
        "cik", "form", "statement", "concept", "period_end", "value", "accession",
        "filing_pos", "row_pos", "scale",
    )


def order_statement(stitched: DataFrame) -> DataFrame:
    """line_no per series: concepts ranked by their least (filing_pos, row_pos), then by name."""
    first_seen = stitched.groupBy(*SERIES, "concept").agg(
        F.min(F.struct("filing_pos", "row_pos")).alias("p")
    ).select(*SERIES, "concept", "p.filing_pos", "p.row_pos")
    w = Window.partitionBy(*SERIES).orderBy("filing_pos", "row_pos", "concept")
    return first_seen.select(
        *SERIES, "concept", (F.row_number().over(w) - 1).cast("int").alias("line_no"),
        "filing_pos", "row_pos",
    )


def complete_grid(stitched: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Every concept of a series at every period of the series; missing cells are null and filled.

    ``lines`` lists the concepts of each series with more columns to keep, such
    as labels; default the concepts alone. Periods per series are bounded by
    the filings read times the date columns per page, so the grid grows
    linearly with the concepts.
    """
    if lines is None:
        lines = stitched.select(*SERIES, "concept").distinct()
    periods = stitched.select(*SERIES, "period_end").distinct()
    cells = stitched.select(*SERIES, "concept", "period_end", "value", "accession", "scale",
                            F.lit(False).alias("filled"))
    return lines.join(periods, SERIES).join(cells, SERIES + ["concept", "period_end"], "left").select(
        *lines.columns, "period_end", "value", "accession", "scale",
        F.coalesce("filled", F.lit(True)).alias("filled"),
    )


def label_statement(stitched: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each concept by the company's label of its name after the first '_'.

    'us-gaap_Assets' and 'abc_Assets' get the same label; with no match or a
    null label the full prefixed concept is kept.
    """
    concepts = stitched.select("cik", "concept").distinct().withColumn(
        "name", after_first_underscore("concept")
    )
    named = labels.select("cik", F.col("concept").alias("name"), "label")
    return concepts.join(named, ["cik", "name"], "left").select(
        "cik", "concept", F.coalesce("label", "concept").alias("label")
    )


def statement_history(stitched: DataFrame, labels: DataFrame) -> DataFrame:
    """Dense, labelled, ordered history rows: one per (cik, form, statement, concept, period_end)."""
    order = order_statement(stitched).select(*SERIES, "concept", "line_no")
    # Labels and line numbers meet here, before there is a row for every period.
    lines = order.join(label_statement(stitched, labels), ["cik", "concept"])
    return complete_grid(stitched, lines).select(
        *SERIES, "concept", "label", "line_no", "period_end", "value", "scale", "accession",
    )


def find_line_item(history: DataFrame, keyword: str = "Revenue", token: int = 0,
                   separator: str = " ", series=SERIES) -> DataFrame:
    """Per series, the least line_no whose label token ``token`` equals ``keyword`` exactly, else -1."""
    from ledgerspark.functions import literal_split_token

    series = list(series)
    lines = history.select(*series, "line_no", "label").distinct()
    hit = literal_split_token("label", separator, token) == F.lit(keyword)
    return lines.groupBy(*series).agg(
        F.coalesce(F.min(F.when(hit, F.col("line_no"))), F.lit(-1)).cast("int").alias("line_no")
    )


def merge_frequencies(history: DataFrame, statement: str = "income_statement") -> DataFrame:
    """Quarterly and annual rows of one statement on one date axis, each tagged by its form.

    A date in both forms gives two rows; year-end columns hold full-year values.
    """
    return history.filter(
        (F.col("statement") == statement) & F.col("form").isin("10-Q", "10-K")
    ).select("cik", "form", "concept", "label", "line_no", "period_end", "value")


def infer_fiscal_calendar(history: DataFrame) -> DataFrame:
    """Fiscal quarter ends (MM-dd) per company from its income-statement dates.

    q4 is the latest 10-K date; q3, q2 and q1 are the three latest distinct
    10-Q dates strictly before it. Fewer than three gives no row.
    """
    dates = history.filter(F.col("statement") == "income_statement").select(
        "cik", "form", "period_end"
    ).distinct()
    anchor = dates.filter(F.col("form") == "10-K").groupBy("cik").agg(F.max("period_end").alias("anchor"))
    quarters = dates.filter(F.col("form") == "10-Q").select("cik", "period_end").distinct().join(
        anchor, "cik"
    ).filter(F.col("period_end") < F.col("anchor"))
    w = Window.partitionBy("cik").orderBy(F.col("period_end").desc())
    top = quarters.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= 3)
    md = lambda n: F.max(F.when(F.col("_n") == n, F.date_format("period_end", "MM-dd")))
    return top.groupBy("cik").agg(
        md(3).alias("q1"), md(2).alias("q2"), md(1).alias("q3"),
        F.date_format(F.max("anchor"), "MM-dd").alias("q4"), F.count(F.lit(1)).alias("_k"),
    ).filter(F.col("_k") == 3).drop("_k")
