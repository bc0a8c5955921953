"""Documents that other jobs need and that haven't landed yet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import cik_string
from ledgerspark.sources.tables import Tables

SUMMARY_FILE = "FilingSummary.xml"


def missing_documents(tables: Tables, directory: DataFrame, filings: DataFrame, located: DataFrame) -> DataFrame:
    """One row per document to fetch: kind, company and, for filings, accession and file.

    Companies of the ``directory`` or with a landed submission need their
    submission and facts documents, ``filings`` their summaries, and filings
    with a summary the ``located`` files of their statements and notes. A
    filing without an accession needs nothing.
    """
    companies = directory.select("cik").union(tables.submissions.select("cik")).distinct()
    listed = filings.filter("accession != ''").select("cik", "accession").distinct()
    files = located.select("cik", "accession", "file_name").distinct().join(listed, ["cik", "accession"], "left_semi")
    # Landed rows are reduced to their keys by the scan; a company has very many facts, so those are made distinct first.
    missing = {
        "submissions": companies.join(tables.submissions, "cik", "left_anti"),
        "facts": companies.join(tables.xbrl_facts.select("cik").distinct().select(cik_string("cik").alias("cik")),
                                "cik", "left_anti"),
        "summary": listed.join(tables.filing_summaries, ["cik", "accession"], "left_anti")
        .withColumn("file_name", F.lit(SUMMARY_FILE)),
        "page": files.join(tables.report_pages, ["cik", "accession", "file_name"], "left_anti"),
    }
    rows = [found.select(F.lit(kind).alias("kind"), "cik", *[
        F.col(name) if name in found.columns else F.lit(None).cast("string").alias(name)
        for name in ("accession", "file_name")]) for kind, found in missing.items()]
    return reduce(DataFrame.unionByName, rows)
