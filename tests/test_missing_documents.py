"""Which documents count as missing, on made-up companies and filings."""

from __future__ import annotations

from types import SimpleNamespace

from ledgerspark.operators.landing import missing_documents

FILE = "cik string, accession string, file_name string"


def test_each_kind_of_document_is_missed_once(spark):
    tables = SimpleNamespace(
        submissions=spark.createDataFrame([("0000000001",), ("0000000003",)], "cik string"),
        xbrl_facts=spark.createDataFrame([(1,), (1,)], "cik long"),
        filing_summaries=spark.createDataFrame([("0000000001", "a1")], "cik string, accession string"),
        report_pages=spark.createDataFrame([("0000000001", "a1", "R2.htm"), ("0000000001", "a1", "r4.htm")], FILE))
    directory = spark.createDataFrame([("0000000001",), ("0000000002",)], "cik string")
    filings = spark.createDataFrame(
        [("0000000001", "a1"), ("0000000001", "a2"), ("0000000001", "a2"), ("0000000001", None), ("0000000001", "")],
        "cik string, accession string")
    # Two statements name R4.htm; the last file belongs to a filing of another form.
    located = spark.createDataFrame([("0000000001", "a1", "R2.htm"), ("0000000001", "a1", "R4.htm"),
                                     ("0000000001", "a1", "R4.htm"), ("0000000001", "a9", "R2.htm")], FILE)
    found = missing_documents(tables, directory, filings, located)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("submissions", "0000000002", None, None), ("facts", "0000000002", None, None),
        ("facts", "0000000003", None, None), ("summary", "0000000001", "a2", "FilingSummary.xml"),
        ("page", "0000000001", "a1", "R4.htm")], key=str)
