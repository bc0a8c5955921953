"""Company profiles and filing indexes from landed submission documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import parse_iso_date, undashed

PROFILE_COLUMNS = [
    "cik", "name", "entity_type", "sic", "sic_description", "ein", "fiscal_year_end",
    "state_of_incorporation", "phone", "tickers", "exchanges", "former_names", "addresses",
]

FILING_ARRAYS = ["accession_number", "form", "report_date", "filing_date", "primary_document"]


def company_profiles(submissions: DataFrame) -> DataFrame:
    """Company metadata as stored: names, industry, tickers, exchanges, year end, addresses."""
    return submissions.select(*PROFILE_COLUMNS)


def filing_index(submissions: DataFrame) -> DataFrame:
    """One row per position of recent.accession_number, in source order (filing_pos 0 first).

    Other arrays are read at the same position; a shorter array gives null
    there. Dates parse as yyyy-MM-dd, empty or malformed text giving null.
    """
    exploded = submissions.select(
        "cik", "recent", F.posexplode("recent.accession_number").alias("filing_pos", "acc")
    )
    at = lambda name: F.try_element_at(F.col(f"recent.{name}"), F.col("filing_pos") + 1)
    return exploded.select(
        "cik",
        F.col("filing_pos").cast("int").alias("filing_pos"),
        undashed("acc").alias("accession"),
        at("form").alias("form"),
        parse_iso_date(at("report_date")).alias("report_date"),
        parse_iso_date(at("filing_date")).alias("filing_date"),
    )


def filing_array_checks(submissions: DataFrame) -> DataFrame:
    """Companies whose parallel recent-filing arrays differ in length, with each length.

    A null array counts as length 0. These companies' filings are still
    indexed; this table quarantines them for review.
    """
    lengths = [
        F.when(F.col(f"recent.{name}").isNull(), F.lit(0))
        .otherwise(F.size(f"recent.{name}")).cast("int").alias(f"n_{name.replace('_number', '')}")
        for name in FILING_ARRAYS
    ]
    out = submissions.select("cik", *lengths)
    names = [f"n_{n.replace('_number', '')}" for n in FILING_ARRAYS]
    same = F.lit(True)
    for n in names[1:]:
        same = same & (F.col(n) == F.col(names[0]))
    return out.filter(~same)
