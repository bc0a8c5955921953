"""XBRL facts, flattened one observation per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import AMOUNT, cik_string, parse_iso_date, undashed

TAXONOMY = "us-gaap"


def flatten_facts(xbrl_facts: DataFrame, taxonomy: str = TAXONOMY, keep: Sequence[str] = ()) -> DataFrame:
    """Typed observations of one taxonomy, with unit and source positions kept.

    Other taxonomies (dei, ifrs-full, company prefixes) are dropped; repeated
    observations are all kept. ``keep`` names landed columns to add unchanged.
    """
    return xbrl_facts.filter(F.col("taxonomy") == taxonomy).select(
        cik_string("cik").alias("cik"),
        "concept", "unit", "unit_pos", "item_pos",
        parse_iso_date("start").alias("period_start"),
        parse_iso_date("end").alias("period_end"),
        F.col("val").cast(AMOUNT).alias("value"),
        undashed("accn").alias("accession"),
        "fy", "fp", "form",
        parse_iso_date("filed").alias("filed"),
        "frame", *keep,
    )


def concept_labels(xbrl_facts: DataFrame, taxonomy: str = TAXONOMY) -> DataFrame:
    """One label per company and concept; the source gives it once per concept, null stays null."""
    # Grouped on the padded CIK, so the result is already hashed by the
    # (cik, concept) key that joins it to the facts.
    return (
        xbrl_facts.filter(F.col("taxonomy") == taxonomy)
        .groupBy(cik_string("cik").alias("cik"), "concept")
        .agg(F.max("label").alias("label"))
    )
