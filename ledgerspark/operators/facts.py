"""Fact deduplication, filing restriction, resolution and labelling.

Keys lead with cik but never stop at it: one filer may hold a large share
of all facts, so every shuffle here is on (cik, concept, period_end, ...)
and spreads that filer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import AMOUNT

# Most filings of one form joined to the facts by broadcast: about 60 MB of (cik, accession).
FILINGS_BROADCAST_ROWS = 1_000_000

DEDUP_COLUMNS = ["cik", "concept", "unit", "unit_pos", "item_pos", "period_start", "period_end",
                 "value", "accession", "form"]


def dedup_facts(flat: DataFrame) -> DataFrame:
    """The first observation, by (unit_pos, item_pos), per (cik, concept, period_end, value).

    Runs across all units and forms. Written as an aggregate so copies
    collapse map-side before the shuffle.
    """
    kept = flat.groupBy("cik", "concept", "period_end", "value").agg(
        F.min(F.struct("unit_pos", "item_pos", "unit", "period_start", "accession", "form")).alias("f")
    )
    return kept.select(
        "cik", "concept", "f.unit", "f.unit_pos", "f.item_pos", "f.period_start", "period_end",
        "value", "f.accession", "f.form",
    )


def report_dates(filings: DataFrame, form: str) -> DataFrame:
    """The distinct report dates of each company's ``form`` filings, broadcast within the counted bound."""
    of_form = filings.filter((F.col("form") == form) & F.col("report_date").isNotNull())
    dates = of_form.select("cik", F.col("report_date").alias("period_end")).distinct()
    return F.broadcast(dates) if of_form.count() <= FILINGS_BROADCAST_ROWS else dates


def dedup_reported_facts(flat: DataFrame, filings: DataFrame, form: str) -> DataFrame:
    """dedup_facts of the facts that end on a report date of the company's ``form`` filings.

    The date is part of the deduplication key, so testing it first changes no
    survivor and keeps the other facts out of the shuffle.
    """
    return dedup_facts(flat.join(report_dates(filings, form), ["cik", "period_end"], "left_semi"))


def facts_in_filings(facts: DataFrame, filings: DataFrame, form: str) -> DataFrame:
    """Facts filed in one of the company's ``form`` filings and ending on one of their report dates.

    The two tests are independent, so prior-period comparatives pass. The
    filing lists are broadcast when counted at no more than
    FILINGS_BROADCAST_ROWS, which keeps the facts from being shuffled for
    either test; above that both sides are shuffled on the join keys.
    """
    of_form = filings.filter(F.col("form") == form)
    accessions = of_form.select("cik", "accession").distinct()
    dates = of_form.select("cik", F.col("report_date").alias("period_end")).filter(
        F.col("period_end").isNotNull()
    ).distinct()
    # The row count of the form's filings bounds both lists and needs no shuffle.
    if of_form.count() <= FILINGS_BROADCAST_ROWS:
        accessions, dates = F.broadcast(accessions), F.broadcast(dates)
    return facts.join(accessions, ["cik", "accession"], "left_semi").join(
        dates, ["cik", "period_end"], "left_semi"
    )


def mean_facts(facts: DataFrame) -> DataFrame:
    """Mean value per (cik, concept, period_end), rounded half-up to 6 decimals, with the count."""
    return facts.groupBy("cik", "concept", "period_end").agg(
        F.round(F.avg("value"), 6).cast(AMOUNT).alias("value"),
        F.count(F.lit(1)).alias("n"),
    )


def last_fact_per_period(facts: DataFrame) -> DataFrame:
    """The observation with the greatest (unit_pos, item_pos) per (cik, concept, period_end)."""
    return facts.groupBy("cik", "concept", "period_end").agg(
        F.max(F.struct("unit_pos", "item_pos", "period_start", "unit", "value", "accession")).alias("f")
    ).select("cik", "concept", "period_end", "f.period_start", "f.unit", "f.value", "f.accession")


def label_facts(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the company's label for each concept, falling back to the concept itself."""
    return facts.join(labels, ["cik", "concept"], "left").withColumn(
        "label", F.coalesce("label", "concept")
    )


def annual_facts(flat: DataFrame, filings: DataFrame, labels: DataFrame,
                 resolve: str = "mean", dedup_first: bool = True) -> DataFrame:
    """Labelled values per company, concept and fiscal-year end from 10-K filings.

    ``resolve='mean'`` averages every surviving value of a date (restatements
    and units mixed); ``'last'`` keeps the last in source order.
    ``dedup_first=False`` applies the filing filter before deduplication, so
    values first listed under another form are kept.
    """
    if dedup_first:
        kept = facts_in_filings(dedup_reported_facts(flat, filings, "10-K"), filings, "10-K")
    else:
        kept = dedup_facts(facts_in_filings(flat, filings, "10-K"))
    if resolve == "mean":
        resolved = mean_facts(kept).drop("n")
    elif resolve == "last":
        resolved = last_fact_per_period(kept).select("cik", "concept", "period_end", "value")
    else:
        raise ValueError(f"resolve must be 'mean' or 'last', not {resolve!r}")
    return label_facts(resolved, labels).select("cik", "concept", "label", "period_end", "value")


def quarterly_facts(flat: DataFrame, filings: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled values per company, concept and quarter end from 10-Q filings, last value winning.

    Three-month and year-to-date values compete; period_start tells them apart.
    """
    kept = facts_in_filings(dedup_reported_facts(flat, filings, "10-Q"), filings, "10-Q")
    last = last_fact_per_period(kept)
    return label_facts(last, labels).select(
        "cik", "concept", "label", "period_start", "period_end", "value"
    )


def pivot_by_date(long: DataFrame, dates=None, keys=("cik", "concept", "label"),
                  date_col: str = "period_end", value_col: str = "value") -> DataFrame:
    """Long rows to one row per key and one column per date of the caller's list.

    Columns are named yyyy-MM-dd. Without a list each row has one column,
    ``values``, a map from date to value, which holds any number of dates and
    needs no pass to find them.
    """
    if dates is None:
        single = long.groupBy(*keys, date_col).agg(F.first(value_col).alias("v"))
        entries = F.collect_list(F.when(F.col(date_col).isNotNull(), F.struct(date_col, "v")))
        return single.groupBy(*keys).agg(F.map_from_entries(F.array_sort(entries)).alias("values"))
    dates = sorted(dates)
    values = [d.isoformat() if hasattr(d, "isoformat") else str(d) for d in dates]
    return (
        long.withColumn("_d", F.date_format(date_col, "yyyy-MM-dd"))
        .groupBy(*keys).pivot("_d", values).agg(F.first(value_col))
    )
