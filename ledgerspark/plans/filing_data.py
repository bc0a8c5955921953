"""Shared building blocks of the end-to-end jobs.

``FilingData`` derives the normalised tables (filings, facts, labels,
directory, report index) from a folder of landed tables, lazily and once
per object. ``StatementExtraction`` locates the statement pages of a set of
filings, parses each once into a written row of its lines and dates, and
derives rejects and the long statements from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import extract, filings as filing_ops, history as hist, reports
from ledgerspark.session import materialize, parse_parallelism
from ledgerspark.sources import directory as directory_src
from ledgerspark.sources import facts as facts_src
from ledgerspark.sources import pages as pages_src
from ledgerspark.sources import submissions as subs_src
from ledgerspark.sources import summaries as summaries_src
from ledgerspark.sources.tables import Tables

PAGE = ["cik", "accession", "file_name"]
STATEMENT = ["cik", "accession", "statement"]


class FilingData:
    """Normalised tables derived from one folder of landed tables.

    ``companies`` lists the company numbers to read; default all.
    """

    def __init__(self, spark: SparkSession, data_dir: str, companies: Sequence[int] | None = None):
        self.spark = spark
        self.tables = Tables(spark, data_dir, companies)

    @cached_property
    def filing_index(self) -> DataFrame:
        return subs_src.filing_index(self.tables.submissions)

    @cached_property
    def filings(self) -> DataFrame:
        return filing_ops.filings_by_form(self.filing_index)

    @cached_property
    def flat_facts(self) -> DataFrame:
        return facts_src.flatten_facts(self.tables.xbrl_facts)

    @cached_property
    def labels(self) -> DataFrame:
        return facts_src.concept_labels(self.tables.xbrl_facts)

    @cached_property
    def directory(self) -> DataFrame:
        return directory_src.ticker_directory(self.tables.ticker_entries)

    @cached_property
    def directory_with_pos(self) -> DataFrame:
        return directory_src.ticker_directory(self.tables.ticker_entries, keep_position=True)

    @cached_property
    def profiles(self) -> DataFrame:
        return subs_src.company_profiles(self.tables.submissions)

    @cached_property
    def resolved_requests(self) -> DataFrame:
        return filing_ops.resolve_tickers(self.tables.ticker_requests, self.directory)

    @cached_property
    def report_index(self) -> DataFrame:
        return summaries_src.report_index(self.tables.filing_summaries)

    @cached_property
    def statement_reports(self) -> DataFrame:
        return reports.statement_reports(self.report_index)

    @cached_property
    def resolved_statements(self) -> DataFrame:
        return reports.resolve_statement(self.statement_reports, self.tables.statement_aliases)

    @cached_property
    def resolved_disclosures(self) -> DataFrame:
        return reports.resolve_disclosure(self.report_index, self.tables.statement_aliases)

    @cached_property
    def recent(self) -> DataFrame:
        return filing_ops.recent_filings(self.filings)

    def extraction(self, filings: DataFrame | None = None, written: bool = False,
                   statements: Sequence[str] = reports.STATEMENTS) -> "StatementExtraction":
        """The extraction of ``statements`` from ``filings`` (default every 10-K and 10-Q filing).

        ``written`` says ``filings`` is already a written table, so it is not written again.
        """
        return StatementExtraction(self, self.filings if filings is None else filings, statements, written)

    @cached_property
    def requested_companies(self) -> DataFrame:
        """Distinct CIKs of the requests whose ticker resolves."""
        return self.resolved_requests.filter(F.col("cik").isNotNull()).select("cik").distinct()

    def history_parts(self, companies: DataFrame | None = None, statements: Sequence[str] = reports.STATEMENTS):
        """Extraction, stitched rows and history of the recent filings of every series.

        ``companies`` (a cik column, and a form column to limit the forms too)
        limits the work to those companies: only their filings are listed and
        only their pages parsed, and each of their series comes out exactly as
        in a run over every company, since series, recent filings and labels
        are all per company.
        """
        filings, labels = self.filings, self.labels
        if companies is not None:
            keys = [name for name in ("cik", "form") if name in companies.columns]
            filings = filings.join(companies.select(*keys).distinct(), keys, "left_semi")
            labels = labels.join(companies.select("cik").distinct(), "cik", "left_semi")
        recent = materialize(self.spark, filing_ops.recent_filings(filings), "recent-filings")
        ex = self.extraction(recent, written=True, statements=statements)
        # One shuffle by series serves both the sums and the choice among filings. A series is small, since few filings
        # are recent, but its rows pack so well that partitions sized by bytes would hold too many: their number is given.
        partitions = parse_parallelism(self.spark, self.tables.report_pages)
        rows = hist.cut_quarterly(ex.filing_statements).repartition(partitions, *hist.SERIES)
        consolidated = hist.consolidate_concepts(rows)
        stitched = materialize(self.spark, hist.stitch(consolidated, recent), "stitched")
        return ex, stitched, hist.statement_history(stitched, labels)


class StatementExtraction:
    """The statement pages of ``filings``, parsed once, and everything derived from them."""

    def __init__(self, data: FilingData, filings: DataFrame, statements=reports.STATEMENTS,
                 written: bool = False):
        self.data = data
        self.spark = data.spark
        # The filing list and the located files are small and feed every
        # branch below; writing them once keeps the summary parse and the
        # filing windows out of each branch's plan.
        listed = filings.select("cik", "filing_pos", "accession", "form", "report_date")
        self.filings = listed if written else materialize(self.spark, listed, "extraction-filings")
        self.statements = statements
        # Only the summaries of these filings are parsed.
        keys = self.filings.select("cik", "accession").distinct()
        listed_reports = summaries_src.report_index(
            data.tables.filing_summaries.join(keys, ["cik", "accession"], "left_semi"), reports.STATEMENT_WORD)
        self.resolved = materialize(self.spark, reports.resolve_statement(
            reports.statement_reports(listed_reports), data.tables.statement_aliases, statements), "resolved-statements")
        self.pages = pages_src.select_pages(self.spark, data.tables.report_pages, self.resolved)

    @cached_property
    def statement_pages(self) -> DataFrame:
        return materialize(self.spark, extract.statement_pages(pages_src.page_rows(self.pages)), "statement-pages")

    @cached_property
    def wanted(self) -> DataFrame:
        return self.filings.select(
            "cik", "accession", F.explode(F.array(*[F.lit(s) for s in self.statements])).alias("statement")
        ).distinct()

    @cached_property
    def rejects(self) -> DataFrame:
        pages = self.statement_pages.select(*PAGE, "reason")
        return materialize(self.spark, extract.statement_rejects(self.wanted, self.resolved, pages, pages), "statement-rejects")

    @cached_property
    def passing(self) -> DataFrame:
        """The page of every located, landed and passing statement, per statement type."""
        return self.statement_pages.filter(F.col("reason").isNull()).join(
            self.resolved.select("cik", "accession", "statement", "file_name"), PAGE)

    @cached_property
    def aligned(self) -> DataFrame:
        """Each line's values paired with its page's dates."""
        return extract.statement_rows(self.passing, *STATEMENT)

    def deduplicated(self, by_concept: bool = False) -> DataFrame:
        lines = extract.without_repeats(F.col("lines"), by_concept)
        return extract.statement_rows(self.passing.withColumn("lines", lines), *STATEMENT)

    @cached_property
    def statement_rows(self) -> DataFrame:
        """``filing_statements``, not written: for jobs that read them once."""
        forms = self.filings.select("cik", "accession", "form").distinct()
        pages = self.passing.withColumn("lines", extract.without_repeats(F.col("lines"))).join(forms, ["cik", "accession"])
        return extract.statement_rows(pages, "cik", "accession", "form", "statement")

    @cached_property
    def filing_statements(self) -> DataFrame:
        return materialize(self.spark, self.statement_rows, "filing-statements")
