"""Locating statement and note reports in filing summaries, and attaching their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATEMENTS = ("balance_sheet", "income_statement", "cash_flow_statement")
DISCLOSURES = ("revenue", "segment")
# Stands in the long name of every statement report.
STATEMENT_WORD = "Statement"

# Aliases are a fixed, user-edited list; anything larger than this is not a
# lookup list and is joined without a broadcast hint.
ALIAS_BROADCAST_ROWS = 10_000


def _aliases(aliases: DataFrame, statements) -> DataFrame:
    chosen = aliases.filter(F.col("statement").isin(list(statements))).select("statement", "priority", "title")
    # The row count bounds the distinct aliases and needs no shuffle.
    small = chosen.count() <= ALIAS_BROADCAST_ROWS
    chosen = chosen.distinct()
    return F.broadcast(chosen) if small else chosen


def statement_reports(index: DataFrame) -> DataFrame:
    """Reports that are statements; the last such report wins per title.

    A statement has both names, a non-empty file and 'Statement'
    (case-sensitive) in its long name.
    """
    candidates = index.filter(
        F.col("title").isNotNull() & F.col("long_name").isNotNull()
        & (F.col("file_name") != "") & F.col("long_name").contains(STATEMENT_WORD)
    )
    return candidates.groupBy("cik", "accession", "title").agg(
        F.max_by(F.struct("report_pos", "long_name", "file_name"), "report_pos").alias("r")
    ).select("cik", "accession", "title", "r.report_pos", "r.long_name", "r.file_name")


def _first_alias(reports: DataFrame, aliases: DataFrame, statements) -> DataFrame:
    matched = reports.select("cik", "accession", "title", "file_name").join(
        _aliases(aliases, statements), "title"
    )
    return matched.groupBy("cik", "accession", "statement").agg(
        F.min_by(F.struct("priority", "title", "file_name"), "priority").alias("a")
    ).select("cik", "accession", "statement", "a.priority", "a.title", "a.file_name")


def resolve_statement(stmt_reports: DataFrame, aliases: DataFrame, statements=STATEMENTS) -> DataFrame:
    """The file of each statement type per filing: the matching alias of least priority."""
    return _first_alias(stmt_reports, aliases, statements)


def resolve_disclosure(index: DataFrame, aliases: DataFrame, statements=DISCLOSURES) -> DataFrame:
    """The file of each note type per filing, searched over all reports.

    The last report per title is taken first; if its file is '' the title is
    skipped. Then the alias of least priority decides.
    """
    last = index.filter(F.col("title").isNotNull()).groupBy("cik", "accession", "title").agg(
        F.max_by("file_name", "report_pos").alias("file_name")
    ).filter(F.col("file_name") != "")
    return _first_alias(last, aliases, statements)


def attach_pages(resolved: DataFrame, pages: DataFrame) -> DataFrame:
    """The landed page body of each resolved file; unlanded files give no row."""
    return resolved.select("cik", "accession", "statement", "file_name").join(
        pages.select("cik", "accession", "file_name", "content"), ["cik", "accession", "file_name"]
    ).select("cik", "accession", "statement", "file_name", "content")


def latest_filing_reports(latest: DataFrame, stmt_reports: DataFrame) -> DataFrame:
    """Statement reports of each company's latest 10-K and latest 10-Q."""
    return latest.select("cik", "form", "accession").join(
        stmt_reports, ["cik", "accession"]
    ).select("cik", "form", "accession", "title", "long_name", "file_name")
