"""End-to-end jobs: each reads a folder of landed tables and returns one result table.

Every job takes ``(spark, data_dir)``. Jobs that persist (directory,
compacted pages, histories, CSV exports, backfills, calendars) write into
a new folder under the session's shared checkpoint folder on each call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import extract, fact_periods, fact_series, facts as fact_ops, filings as filing_ops
from ledgerspark.operators import history as hist, landing, refresh, reports, store, successions, totals
from ledgerspark.plans.filing_data import PAGE, FilingData
from ledgerspark.session import materialize, run_dir
from ledgerspark.sources import directory as directory_src
from ledgerspark.sources import facts as facts_src
from ledgerspark.sources import pages as pages_src
from ledgerspark.sources import statement_csv
from ledgerspark.sources import submissions as subs_src
from ledgerspark.streaming.facts_intake import current_facts, start_facts_intake
from ledgerspark.streaming.page_intake import page_register, start_page_intake

# -- directory, profiles and filings -----------------------------------------


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CIK and name per listed ticker, the last listed entry winning."""
    return FilingData(spark, data_dir).directory


def refresh_directory(spark: SparkSession, data_dir: str, update: bool = False,
                      store_path: str | None = None) -> DataFrame:
    """Persist the ticker directory (overwrite on update, else only if absent) and return it."""
    data = FilingData(spark, data_dir)
    path = store_path or run_dir(spark, "directory")
    return directory_src.refresh_directory(spark, data.tables.ticker_entries, path, update)


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's upper-cased ticker, its CIK (null when unknown) and a valid form."""
    return FilingData(spark, data_dir).resolved_requests.select("request_id", "ticker_norm", "cik", "form_norm")


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company metadata from the submission documents."""
    return FilingData(spark, data_dir).profiles


def profile_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company profile fields for each requested ticker."""
    data = FilingData(spark, data_dir)
    return filing_ops.profile_by_ticker(data.resolved_requests, data.profiles)


def filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed filing, in source order."""
    return FilingData(spark, data_dir).filing_index


def filing_array_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose recent-filing arrays have unequal lengths."""
    return subs_src.filing_array_checks(FilingData(spark, data_dir).tables.submissions)


def filings_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-K and 10-Q filings, exact form match."""
    return FilingData(spark, data_dir).filings


def filing_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date and undashed accession of each 10-K and 10-Q filing."""
    return filing_ops.filing_accessions(FilingData(spark, data_dir).filings)


def latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's first listed 10-K and 10-Q."""
    return filing_ops.latest_filing(FilingData(spark, data_dir).filings)


def recent_filings(spark: SparkSession, data_dir: str, max_filings: int = filing_ops.MAX_FILINGS) -> DataFrame:
    """The first eleven filings of each form per company."""
    return filing_ops.recent_filings(FilingData(spark, data_dir).filings, max_filings)


# -- facts --------------------------------------------------------------------


def flatten_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """us-gaap observations as typed rows."""
    return FilingData(spark, data_dir).flat_facts


def concept_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per company and us-gaap concept."""
    return FilingData(spark, data_dir).labels


def dedup_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First observation per company, concept, end date and value."""
    return fact_ops.dedup_facts(FilingData(spark, data_dir).flat_facts)


def _facts_in(data: FilingData, form: str) -> DataFrame:
    return fact_ops.facts_in_filings(fact_ops.dedup_facts(data.flat_facts), data.filings, form)


def facts_in_filings(spark: SparkSession, data_dir: str, forms=("10-K", "10-Q")) -> DataFrame:
    """Deduplicated facts of each form's filings and report dates, tagged with the form."""
    data = FilingData(spark, data_dir)
    out = None
    for form in forms:
        part = _facts_in(data, form).select(
            F.lit(form).alias("form_filter"), "cik", "concept", "unit", "unit_pos", "item_pos",
            "period_start", "period_end", "value", "accession",
        )
        out = part if out is None else out.unionByName(part)
    return out


def mean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the surviving 10-K fact values per company, concept and date."""
    return fact_ops.mean_facts(_facts_in(FilingData(spark, data_dir), "10-K"))


def last_fact_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last observation per company, concept and date among 10-Q facts."""
    return fact_ops.last_fact_per_period(_facts_in(FilingData(spark, data_dir), "10-Q")).select(
        "cik", "concept", "period_end", "period_start", "unit", "value", "accession"
    )


def label_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual facts with the company's label of each concept."""
    data = FilingData(spark, data_dir)
    means = fact_ops.mean_facts(_facts_in(data, "10-K"))
    return fact_ops.label_facts(means, data.labels).select("cik", "concept", "label", "period_end", "value")


def annual_facts(spark: SparkSession, data_dir: str, companies: Sequence[int] | None = None) -> DataFrame:
    """Labelled us-gaap values per company, concept and fiscal-year end, from 10-K filings.

    ``companies`` lists the company numbers wanted; default all.
    """
    data = FilingData(spark, data_dir, companies)
    return fact_ops.annual_facts(data.flat_facts, data.filings, data.labels)


def annual_facts_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual facts resolved by the last value in source order."""
    data = FilingData(spark, data_dir)
    return fact_ops.annual_facts(data.flat_facts, data.filings, data.labels, resolve="last")


def annual_facts_form_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual facts with the filing filter before deduplication."""
    data = FilingData(spark, data_dir)
    return fact_ops.annual_facts(data.flat_facts, data.filings, data.labels, dedup_first=False)


def quarterly_facts(spark: SparkSession, data_dir: str, companies: Sequence[int] | None = None) -> DataFrame:
    """Labelled us-gaap values per company, concept and quarter end, last value winning.

    ``companies`` lists the company numbers wanted; default all.
    """
    data = FilingData(spark, data_dir, companies)
    return fact_ops.quarterly_facts(data.flat_facts, data.filings, data.labels)


def annual_facts_wide(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """annual_facts with one column per fiscal-year-end date given, else a date-to-value map."""
    long = annual_facts(spark, data_dir)
    return fact_ops.pivot_by_date(long, dates)


def quarterly_facts_wide(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """quarterly_facts with one column per quarter-end date given, else a date-to-value map."""
    long = quarterly_facts(spark, data_dir)
    return fact_ops.pivot_by_date(long, dates)


def requested_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """annual_facts or quarterly_facts, by the form asked for, of each request's company."""
    data = FilingData(spark, data_dir)
    requests = materialize(spark, data.resolved_requests.filter("cik is not null and form_norm is not null").select(
        "request_id", "cik", F.col("form_norm").alias("form")), "fact-requests")
    companies = requests.select("cik").distinct()
    flat, labels, filings = [table.join(companies, "cik", "left_semi")
                             for table in (data.flat_facts, data.labels, data.filings)]
    annual = fact_ops.annual_facts(flat, filings, labels).withColumns(
        {"form": F.lit("10-K"), "period_start": F.lit(None).cast("date")})
    quarterly = fact_ops.quarterly_facts(flat, filings, labels).withColumn("form", F.lit("10-Q"))
    return requests.join(annual.unionByName(quarterly), ["cik", "form"]).select(
        "request_id", "cik", "form", "concept", "label", "period_start", "period_end", "value")


def facts_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current value per concept, unit, calendar frame and company, to compare companies."""
    return fact_series.facts_frames(facts_src.flatten_facts(
        FilingData(spark, data_dir).tables.xbrl_facts, keep=("entity_name", "start")))


def discrete_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-quarter amounts, with quarters that were only reported cumulatively derived."""
    return fact_series.discrete_quarters(FilingData(spark, data_dir).flat_facts)


def fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each fact has had and when it was known, to find restatements."""
    return fact_series.fact_versions(FilingData(spark, data_dir).flat_facts)


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts as shares of revenue or total assets, beside the median of the company's industry."""
    submissions = FilingData(spark, data_dir).tables.submissions
    return fact_series.peer_comparison(facts_frames(spark, data_dir), submissions)


def trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts of four quarters in a row together, at each quarter end."""
    return fact_periods.trailing_years(discrete_quarters(spark, data_dir))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins, returns, liquidity, debt and growth of every company at each quarter end."""
    return fact_periods.financial_ratios(facts_src.flatten_facts(
        FilingData(spark, data_dir).tables.xbrl_facts, keep=("start",)))


def industry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every amount by industry, its groups and over all companies, per calendar frame."""
    return fact_periods.industry_totals(facts_frames(spark, data_dir), FilingData(spark, data_dir).tables.submissions)


def facts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of a company on the day of each of its annual and quarterly filings."""
    data = FilingData(spark, data_dir)
    versions = materialize(spark, fact_series.fact_versions(data.flat_facts), "fact-versions")
    return fact_periods.facts_as_of(versions, data.filings)


# -- reports and pages --------------------------------------------------------


def report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of every filing summary."""
    return FilingData(spark, data_dir).report_index


def statement_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement reports of each summary, the last winning per title."""
    return FilingData(spark, data_dir).statement_reports


def resolve_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file of each statement type in each filing."""
    return FilingData(spark, data_dir).resolved_statements


def resolve_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file of the revenue and segment notes in each filing."""
    return FilingData(spark, data_dir).resolved_disclosures


def latest_filing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement reports of each company's latest 10-K and 10-Q."""
    data = FilingData(spark, data_dir)
    return reports.latest_filing_reports(filing_ops.latest_filing(data.filings), data.statement_reports)


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, facts, filing summaries and report pages that are still to be fetched."""
    data = FilingData(spark, data_dir)
    located = data.resolved_statements.unionByName(data.resolved_disclosures)
    return landing.missing_documents(data.tables, data.directory, data.filings, located)


def compact_report_pages(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Write the landed pages as one compacted table, repeated landings collapsed."""
    data = FilingData(spark, data_dir)
    return pages_src.compact_report_pages(spark, data.tables.report_pages, store_path or run_dir(spark, "pages"))


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed page body of each resolved statement and note file."""
    data = FilingData(spark, data_dir)
    resolved = materialize(spark, data.resolved_statements.unionByName(data.resolved_disclosures), "resolved-files")
    pages = pages_src.select_pages(spark, data.tables.report_pages, resolved, spread=False)
    return reports.attach_pages(resolved, pages)


def _all_page_cells(data: FilingData) -> DataFrame:
    pages = pages_src.parsed_pages(data.spark, data.tables.report_pages)
    return materialize(data.spark, pages_src.page_cells(pages), "page-cells")


def page_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every th and td of every landed page."""
    pages = pages_src.parsed_pages(spark, FilingData(spark, data_dir).tables.report_pages)
    return pages_src.page_cells_output(pages_src.page_cells(pages))


def statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items and their numbered value cells, for every landed page."""
    cells = _all_page_cells(FilingData(spark, data_dir))
    return extract.statement_cells(cells, extract.statement_lines(cells))


def statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered period-end dates of every landed page."""
    return extract.statement_periods(_all_page_cells(FilingData(spark, data_dir)))


def statement_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit scale and multiplier of every landed page."""
    data = FilingData(spark, data_dir)
    keys = data.tables.report_pages.select(*PAGE).distinct()
    return extract.statement_units(_all_page_cells(data), keys)


def statement_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, scaled numbers of the statement cells of every landed page."""
    data = FilingData(spark, data_dir)
    cells = _all_page_cells(data)
    keys = data.tables.report_pages.select(*PAGE).distinct()
    stmt = extract.statement_cells(cells, extract.statement_lines(cells))
    return extract.statement_amounts(stmt, extract.statement_units(cells, keys))


def _note_cells(data: FilingData, statement: str) -> DataFrame:
    keys = data.filings.select("cik", "accession").distinct()
    resolved = materialize(data.spark, data.resolved_disclosures.filter(F.col("statement") == statement).join(
        keys, ["cik", "accession"], "left_semi"
    ), "note-files")
    cells = pages_src.page_cells(pages_src.select_pages(data.spark, data.tables.report_pages, resolved))
    return cells.join(resolved.select(*PAGE), PAGE)


def revenue_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All th and td cells of each 10-K and 10-Q filing's revenue note."""
    cells = _note_cells(FilingData(spark, data_dir), "revenue")
    return cells.select("cik", "accession", "table_pos", "row_pos", "cell_pos", "tag", "text")


def segment_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The th cells of each 10-K and 10-Q filing's segment note."""
    cells = _note_cells(FilingData(spark, data_dir), "segment")
    return cells.filter(F.col("tag") == "th").select("cik", "accession", "table_pos", "row_pos", "cell_pos", "text")


# -- statements ---------------------------------------------------------------


def statement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of 10-K and 10-Q filings that cannot be located, fetched or parsed."""
    return FilingData(spark, data_dir).extraction().rejects


def _attached_extraction(spark: SparkSession, data_dir: str):
    """The extraction of every located statement page, amended filings included."""
    data = FilingData(spark, data_dir)
    kinds = {field.name: field.dataType for field in data.filings.schema}
    located = data.resolved_statements.select("cik", "accession").distinct()
    return data.extraction(located.withColumns(
        {name: F.lit(None).cast(kinds[name]) for name in ("filing_pos", "form", "report_date")}))


def align_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's values paired with its page's dates, for passing statements."""
    return _attached_extraction(spark, data_dir).aligned


def dedup_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines whose value vector does not repeat an earlier line's."""
    return _attached_extraction(spark, data_dir).deduplicated()


def dedup_statement_rows_by_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines, dropping only repeats of an earlier line with the same concept."""
    return _attached_extraction(spark, data_dir).deduplicated(by_concept=True)


def filing_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long balance sheet, income statement and cash flow of every 10-K and 10-Q."""
    return FilingData(spark, data_dir).extraction().filing_statements


def requested_statements(spark: SparkSession, data_dir: str, accessions: Mapping[int, str] | None = None,
                         statements: Sequence[str] = reports.STATEMENTS) -> DataFrame:
    """The wanted statements of one filing per request; only those filings' pages are parsed.

    ``accessions`` names filings by request_id, dashes or not; such a filing
    may have any form. Other requests get their company's latest filing of the
    requested form.
    """
    data = FilingData(spark, data_dir)
    named = spark.createDataFrame([(int(request), accession.replace("-", "")) for request, accession
                                   in (accessions or {}).items()], "request_id bigint, accession string")
    requests = data.resolved_requests.filter("cik is not null").select("request_id", "cik", "form_norm").join(
        named, "request_id", "left")
    listed = data.filing_index.groupBy("cik", "accession").agg(
        F.min_by(F.struct("form", "filing_pos", "report_date"), "filing_pos").alias("f")
    ).select("cik", "accession", "f.*")
    by_name = requests.filter("accession is not null").join(listed, ["cik", "accession"])
    latest = filing_ops.latest_filing(data.filings)
    by_form = requests.filter("accession is null").drop("accession").join(
        latest, (requests["cik"] == latest["cik"]) & (F.col("form_norm") == latest["form"])).drop(latest["cik"])
    chosen = materialize(spark, by_name.unionByName(by_form), "requested-filings")
    filings = chosen.select("cik", "filing_pos", "accession", "form", "report_date").distinct()
    found = data.extraction(filings, statements=statements).filing_statements
    return chosen.select("request_id", "cik", "accession").join(found, ["cik", "accession"]).select(
        "request_id", "cik", "accession", "form", "statement", "row_pos", "col_pos", "concept", "period_end",
        "value", "scale")


def statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount extracted from statement pages, checked against the facts of its filing."""
    data = FilingData(spark, data_dir)
    return fact_series.reconcile_statements(data.extraction().statement_rows, data.flat_facts)


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every statement page make up which total, and whether they add up."""
    return totals.statement_totals(FilingData(spark, data_dir).extraction().filing_statements)


def concept_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which concept continues each line of a company's statements that was renamed."""
    data = FilingData(spark, data_dir)
    filings = data.filings.select("cik", "accession", "form", "filing_pos").distinct()
    cells = data.extraction().aligned.join(filings, ["cik", "accession"])
    return successions.concept_successions(materialize(spark, hist.cut_quarterly(cells), "statement-lines"))


def latest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three statements of each company's latest 10-K and latest 10-Q."""
    data = FilingData(spark, data_dir)
    latest = filing_ops.latest_filing(data.filings).select("cik", "accession")
    filings = data.filings.join(latest, ["cik", "accession"], "left_semi")
    return data.extraction(filings).filing_statements


def leading_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-Q statement values cut to the first two date columns."""
    fs = FilingData(spark, data_dir).extraction().filing_statements
    return hist.leading_periods(fs).select(
        "cik", "accession", "statement", "row_pos", "col_pos", "concept", "period_end", "value"
    )


def consolidate_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of lines that repeat a concept within one filing's statement."""
    fs = FilingData(spark, data_dir).extraction().filing_statements
    return hist.consolidate_concepts(hist.cut_quarterly(fs)).select(
        "cik", "accession", "statement", "concept", "col_pos", "row_pos", "period_end", "value", "scale"
    )


STITCH_COLUMNS = ["cik", "statement", "concept", "period_end", "value", "accession", "filing_pos", "row_pos", "scale"]


def stitch_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual series, each period's column from the newest 10-K showing it."""
    _, stitched, _ = FilingData(spark, data_dir).history_parts()
    return stitched.filter(F.col("form") == "10-K").select(*STITCH_COLUMNS)


def stitch_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly series, each period's column from the newest 10-Q showing it."""
    _, stitched, _ = FilingData(spark, data_dir).history_parts()
    return stitched.filter(F.col("form") == "10-Q").select(*STITCH_COLUMNS)


def order_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line order of each stitched series."""
    _, stitched, _ = FilingData(spark, data_dir).history_parts()
    return hist.order_statement(stitched)


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense concept-by-period grid of each stitched series."""
    _, stitched, _ = FilingData(spark, data_dir).history_parts()
    return hist.complete_grid(stitched).drop("scale")


def label_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each stitched statement concept."""
    data = FilingData(spark, data_dir)
    _, stitched, _ = data.history_parts()
    return hist.label_statement(stitched, data.labels)


HISTORY_COLUMNS = ["cik", "form", "statement", "concept", "label", "line_no", "period_end", "value", "scale", "accession"]


REJECTS_DDL = "cik string, accession string, statement string, reason string"


INCOME = ("income_statement",)


def _history_run(data: FilingData, companies: DataFrame | None = None,
                 statements: Sequence[str] = reports.STATEMENTS) -> str:
    """Build the history of ``statements`` (of ``companies`` only, if given), write it under a new run folder
    partitioned by form and statement, with the reject log beside it; return the folder."""
    spark = data.spark
    ex, _, history = data.history_parts(companies, statements)
    root = run_dir(spark, "history")
    ex.rejects.write.parquet(f"{root}/rejects")
    store.write_history(history, f"{root}/history", mode="overwrite")
    return root


def _written_history(data: FilingData, companies: DataFrame | None = None,
                     statements: Sequence[str] = reports.STATEMENTS) -> DataFrame:
    root = _history_run(data, companies, statements)
    return data.spark.read.schema(store.HISTORY_DDL).parquet(f"{root}/history").select(*HISTORY_COLUMNS)


def statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, date-sorted statement histories per company, form and statement."""
    return _written_history(FilingData(spark, data_dir))


def statement_history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject log written beside a built history: its filings' statements that could not be used."""
    root = _history_run(FilingData(spark, data_dir))
    return spark.read.schema(REJECTS_DDL).parquet(f"{root}/rejects")


def requested_statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """statement_history of the requested companies only; only their filings' pages are parsed."""
    data = FilingData(spark, data_dir)
    return _written_history(data, data.requested_companies)


def statement_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement history rendered as wide CSV lines, also written one file per series."""
    data = FilingData(spark, data_dir)
    history = _written_history(data)
    lines = materialize(spark, statement_csv.render_statement_csv(history, "cik"), "history-csv-lines")
    statement_csv.write_statement_files(lines, run_dir(spark, "history-csv"), "cik")
    return lines.select("cik", "form", "statement", "line_index", "line")


def pivot_statement(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Statement histories as concept-by-date rows: a column per date given, else a date-to-value map."""
    history = _written_history(FilingData(spark, data_dir))
    keys = ("cik", "form", "statement", "concept", "label", "line_no")
    return fact_ops.pivot_by_date(history, dates, keys=keys)


def find_line_item(spark: SparkSession, data_dir: str, keyword: str = "Revenue", token: int = 0,
                   separator: str = " ") -> DataFrame:
    """Per history series, the first line whose label token equals the keyword, else -1."""
    history = _written_history(FilingData(spark, data_dir))
    return hist.find_line_item(history, keyword, token, separator)


def merge_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly and annual income histories on one date axis, tagged by form."""
    return hist.merge_frequencies(_written_history(FilingData(spark, data_dir), statements=INCOME))


def _calendar(data: FilingData, history: DataFrame) -> DataFrame:
    tickers = directory_src.ticker_by_cik(data.directory_with_pos)
    return hist.infer_fiscal_calendar(history).join(tickers, "cik", "left").select(
        "cik", "ticker", "q1", "q2", "q3", "q4"
    )


def infer_fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal quarter-end month-days per company from its income-statement dates."""
    data = FilingData(spark, data_dir)
    return _calendar(data, _written_history(data, statements=INCOME))


# -- stored files and build-if-missing ------------------------------------------


def read_statement_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored wide statement files back to long rows."""
    data = FilingData(spark, data_dir)
    return statement_csv.read_statement_csv(data.tables.stored_statement_files, data.directory)


def write_statement_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statement files read back and rendered again, one file per series."""
    data = FilingData(spark, data_dir)
    rows = statement_csv.read_statement_csv(data.tables.stored_statement_files, data.directory)
    lines = materialize(spark, statement_csv.render_statement_csv(rows, "ticker"), "stored-csv-lines")
    statement_csv.write_statement_files(lines, run_dir(spark, "stored-csv"), "ticker")
    return lines.select("ticker", "form", "statement", "line_index", "line")


def refresh_histories(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Stored statement files with the periods that filings have reported since, written back where any are new.

    A later run with the same ``store_path`` starts from the files refreshed there.
    """
    data = FilingData(spark, data_dir)
    path = store_path or run_dir(spark, "statement-files")
    files = materialize(spark, refresh.current_files(spark, data.tables.stored_statement_files, path), "stored-files")
    stored = materialize(spark, statement_csv.read_statement_csv(files, data.directory), "stored-rows")
    history = _written_history(data, stored.filter("cik is not null").select("cik", "form").distinct())
    return refresh.refresh_histories(spark, files, stored, history, path)


def backfill_statements(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Build and store histories only for requested series with none stored."""
    data = FilingData(spark, data_dir)
    path = store_path or run_dir(spark, "history-store")
    request = (spark, data.resolved_requests, data.tables.stored_statement_files)
    history = _written_history(data, store.missing_series(*request, path))
    return store.backfill_statements(*request, history, path)


def store_fiscal_calendar(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Each quarter-mode company's stored calendar, inferring and storing missing ones."""
    data = FilingData(spark, data_dir)
    path = store_path or run_dir(spark, "calendar-store")
    request = (spark, data.resolved_requests, data.tables.stored_calendars)
    history = _written_history(data, store.missing_calendars(*request, path), INCOME)
    return store.store_fiscal_calendar(*request, _calendar(data, history), path)


def income_timeline(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Each request's income history per form with its revenue line; missing series and calendars stored.

    A later run with the same ``store_root`` reads what earlier ones stored
    there and builds only what is still missing.
    """
    data = FilingData(spark, data_dir)
    root = store_root or run_dir(spark, "timeline-store")
    files = data.tables.stored_statement_files
    needed = store.without_income_file(store.timeline_forms(data.resolved_requests), files)
    calendars = (spark, data.resolved_requests, data.tables.stored_calendars)
    both_forms = F.explode(F.array(F.lit("10-K"), F.lit("10-Q"))).alias("form")
    missing = store.missing_series(spark, needed, files, f"{root}/history").unionByName(
        store.missing_calendars(*calendars, f"{root}/calendars").select("cik", both_forms))
    history = _written_history(data, missing)
    store.backfill_statements(spark, needed, files, history, f"{root}/history")
    store.store_fiscal_calendar(*calendars, _calendar(data, history), f"{root}/calendars")
    stored_rows = statement_csv.read_statement_csv(files, data.directory)
    kept = store.read_if_exists(spark, f"{root}/history", store.HISTORY_DDL)
    return store.income_timeline(data.resolved_requests, stored_rows, kept)


def page_intake(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the landed pages into a stored cell table and return the register of pages."""
    root = store_dir or run_dir(spark, "page-intake")
    start_page_intake(spark, f"{data_dir}/report_pages*.parquet", root).awaitTermination()
    return page_register(spark, root)


def facts_intake(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the landed XBRL observations into a store of facts and return the current value of each."""
    root = store_dir or run_dir(spark, "facts-intake")
    start_facts_intake(spark, f"{data_dir}/xbrl_facts*.parquet", root).awaitTermination()
    return current_facts(spark, root)
