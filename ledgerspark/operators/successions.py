"""Which concept continues a statement line that a company renamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["cik", "form", "statement"]


def concept_successions(cells: DataFrame) -> DataFrame:
    """One row per series and concept, with the concept that continues it in newer filings.

    ``cells`` are statement cells with the form and ``filing_pos`` of their
    filing, 0 for the newest. One concept may continue another if all its
    filings are newer. Newer filings repeat earlier periods, so a renamed line
    shows the same values on the same dates under both names: the successor is
    the one that does so on most dates, provided that neither side has another
    match as good. Zeros match nothing.
    """
    lines = cells.filter(F.col("value").isNotNull())
    concepts = lines.groupBy(*SERIES, "concept").agg(
        F.max("filing_pos").alias("oldest"), F.min("filing_pos").alias("newest"),
        F.max_by("accession", "filing_pos").alias("first_accession"),
        F.min_by("accession", "filing_pos").alias("last_accession"))
    placed = lines.filter("value != 0").select(*SERIES, "concept", "period_end", "value").distinct().join(
        concepts.select(*SERIES, "concept", "oldest", "newest"), [*SERIES, "concept"])
    date = [*SERIES, "period_end", "value"]
    later = placed.select(*date, F.col("concept").alias("successor"), F.col("oldest").alias("successor_oldest"))
    # Few lines of one company's statement have the same value on the same date.
    pairs = placed.join(later, date).filter("successor_oldest < newest").groupBy(*SERIES, "concept", "successor").agg(
        F.count_distinct("period_end").cast("int").alias("matches"))

    def best(side: str):
        rivals = Window.partitionBy(*SERIES, side)
        as_good = F.count(F.lit(1)).over(Window.partitionBy(*SERIES, side, "matches"))
        return (F.col("matches") == F.max("matches").over(rivals)) & (as_good == 1)

    chosen = pairs.withColumns({"_own": best("concept"), "_other": best("successor")}).filter("_own and _other")
    return concepts.join(chosen.select(*SERIES, "concept", "successor", "matches"), [*SERIES, "concept"], "left").select(
        *SERIES, "concept", "first_accession", "last_accession", "successor", "matches")
