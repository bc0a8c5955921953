"""Filing selection and ticker resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANNUAL = "10-K"
QUARTERLY = "10-Q"
PERIODIC_FORMS = (ANNUAL, QUARTERLY)
MAX_FILINGS = 11


def filings_by_form(filing_index: DataFrame, forms=PERIODIC_FORMS) -> DataFrame:
    """Filings whose form equals one of ``forms`` exactly; amendments such as 10-K/A are excluded."""
    return filing_index.filter(F.col("form").isin(list(forms)))


def filing_accessions(filings: DataFrame) -> DataFrame:
    """Report date and undashed accession of each periodic filing."""
    return filings.select("cik", "form", "filing_pos", "report_date", "accession")


def latest_filing(filings: DataFrame) -> DataFrame:
    """Per company and form, the first listed filing; no date is compared."""
    return filings.groupBy("cik", "form").agg(
        F.min_by(F.struct("accession", "filing_pos", "report_date"), "filing_pos").alias("f")
    ).select("cik", "form", "f.accession", "f.filing_pos", "f.report_date")


def recent_filings(filings: DataFrame, max_filings: int = MAX_FILINGS) -> DataFrame:
    """The first ``max_filings`` filings of each form per company, in source order.

    rank is zero-based. Filings later found to lack a statement still count.
    """
    w = Window.partitionBy("cik", "form").orderBy("filing_pos")
    return (
        filings.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
        .filter(F.col("rank") < max_filings)
        .select("cik", "form", "filing_pos", "rank", "accession", "report_date")
    )


def resolve_tickers(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Each request with its upper-cased ticker, its CIK (null when unknown) and a valid form.

    White space around a ticker is kept, so padded tickers do not resolve.
    form_norm is the upper-cased form when that is 10-K or 10-Q, else null.
    """
    upper_form = F.upper("form")
    normalised = requests.select(
        "request_id",
        F.upper("ticker").alias("ticker_norm"),
        F.when(upper_form.isin(list(PERIODIC_FORMS)), upper_form).alias("form_norm"),
        *[c for c in requests.columns if c not in ("request_id", "ticker", "form")],
    )
    return normalised.join(
        directory.select(F.col("ticker").alias("ticker_norm"), "cik"), "ticker_norm", "left"
    )


def profile_by_ticker(resolved: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request's company name, SIC, fiscal year end and state, through its CIK."""
    return resolved.select("request_id", "cik").join(
        profiles.select("cik", "name", "sic", "fiscal_year_end", "state_of_incorporation"),
        "cik", "left",
    ).select("request_id", "cik", "name", "sic", "fiscal_year_end", "state_of_incorporation")
