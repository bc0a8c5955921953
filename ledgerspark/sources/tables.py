"""Loading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "ticker_entries", "submissions", "xbrl_facts", "filing_summaries", "report_pages",
    "statement_aliases", "ticker_requests", "stored_statement_files", "stored_calendars",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


COMPANY_TABLES = ("submissions", "xbrl_facts", "filing_summaries", "report_pages")


class Tables:
    """Lazy accessor for the landed tables of one folder, of all companies or of those numbered ``companies``.

    The company numbers are compared as each table stores them, so the test
    reaches the Parquet scan and skips row groups of other companies.
    """

    def __init__(self, spark: SparkSession, data_dir: str, companies: Sequence[int] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.companies = companies

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        table = read_table(self.spark, self.data_dir, name)
        if self.companies is None or name not in COMPANY_TABLES:
            return table
        numbers = [int(company) for company in self.companies]
        return table.filter(F.col("cik").isin(numbers if name == "xbrl_facts" else [f"{n:010d}" for n in numbers]))
