"""Ticker directory from the landed ticker listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import cik_string

DIRECTORY_DDL = "ticker string, cik string, name string"


def ticker_directory(entries: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per ticker exactly as listed; the entry with the greatest entry_pos wins.

    Columns: ticker, cik (10-digit string), name (the title unchanged), and
    entry_pos of the winning entry when ``keep_position`` is set.
    """
    winner = entries.groupBy("ticker").agg(
        F.max_by(F.struct("cik_str", "title", "entry_pos"), "entry_pos").alias("w")
    )
    cols = [
        F.col("ticker"),
        cik_string(F.col("w.cik_str")).alias("cik"),
        F.col("w.title").alias("name"),
    ]
    if keep_position:
        cols.append(F.col("w.entry_pos").alias("entry_pos"))
    return winner.select(*cols)


def ticker_by_cik(directory_with_pos: DataFrame) -> DataFrame:
    """Each company's current ticker: the directory ticker whose winning entry is listed last."""
    return directory_with_pos.groupBy("cik").agg(
        F.max_by("ticker", "entry_pos").alias("ticker")
    )


def refresh_directory(spark: SparkSession, entries: DataFrame, store_path: str,
                      update: bool = False) -> DataFrame:
    """Persist the ticker directory at ``store_path`` and return the stored copy.

    With ``update`` the directory is rebuilt and overwritten. Otherwise a
    stored copy is kept as it is, even if stale, and one is built and saved
    only when nothing is stored yet, so reruns change nothing.
    """
    built = ticker_directory(entries)
    built.write.mode("overwrite" if update else "ignore").parquet(store_path)
    return spark.read.schema(DIRECTORY_DDL).parquet(store_path)
