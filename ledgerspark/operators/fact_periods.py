"""Facts added up over four quarters and over industries, and facts as they were known on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import AMOUNT
from ledgerspark.operators.fact_series import QUARTER_DAYS, YEAR_DAYS, discrete_quarters, is_currency

TOTAL = "decimal(38,6)"
LEVELS = {"industry": 4, "group": 3, "major": 2}
"""Levels of industry codes, with the leading digits that companies of one code have in common."""
FLOWS = ("NetIncomeLoss", "OperatingIncomeLoss", "Revenues")
BALANCES = ("Assets", "AssetsCurrent", "Liabilities", "LiabilitiesCurrent", "StockholdersEquity")
RATIOS = {
    "net_margin": ("NetIncomeLoss", "Revenues"),
    "operating_margin": ("OperatingIncomeLoss", "Revenues"),
    "return_on_assets": ("NetIncomeLoss", "Assets"),
    "return_on_equity": ("NetIncomeLoss", "StockholdersEquity"),
    "current_ratio": ("AssetsCurrent", "LiabilitiesCurrent"),
    "debt_ratio": ("Liabilities", "Assets"),
    "revenue_growth": ("Revenues", "earlier_revenues"),
}
"""The two amounts that each ratio divides."""


def trailing_years(quarters: DataFrame) -> DataFrame:
    """Sums of four quarters of ``discrete_quarters`` in a row, each beginning the day after the one before ends.

    Of quarters that end on the same day the one that starts latest counts. A
    missing quarter ends the row of quarters, so no sum reaches across it.
    """
    series = ["cik", "concept", "unit"]
    latest = quarters.filter(is_currency()).groupBy(*series, "period_end").agg(
        F.max(F.struct("period_start", "value", "basis")).alias("q"))
    # One quarter a day at most, so a series' map stays short however many companies there are.
    chained = latest.groupBy(*series).agg(
        F.map_from_entries(F.collect_list(F.struct("period_end", "q"))).alias("by_end")
    ).select(*series, "by_end", F.explode("by_end").alias("period_end", "q1"))
    for n in (2, 3, 4):
        chained = chained.withColumn(f"q{n}", F.try_element_at("by_end", F.date_sub(f"q{n - 1}.period_start", 1)))
    four = [F.col(f"q{n}") for n in (1, 2, 3, 4)]
    return chained.filter("q4 is not null").select(
        *series, F.col("q4.period_start").alias("period_start"), "period_end",
        sum((q["value"] for q in four[1:]), four[0]["value"]).cast(AMOUNT).alias("value"),
        sum(((q["basis"] == "derived").cast("int") for q in four[1:]), (four[0]["basis"] == "derived").cast("int"))
        .alias("derived"))


def industry_totals(frames: DataFrame, submissions: DataFrame) -> DataFrame:
    """Totals of ``facts_frames`` amounts by industry, industry group, major group and over all companies.

    Industry codes are up to four digits; companies without one count in the
    level 'all' only, whose code is null.
    """
    key = ["concept", "unit", "frame"]
    coded = submissions.filter(F.col("sic").rlike(r"\A[0-9]{1,4}\z")).select(
        "cik", F.lpad("sic", 4, "0").alias("industry"))
    # Companies of one industry are added up first, so the wider levels take few rows.
    by_industry = frames.filter(is_currency()).join(coded, "cik", "left").groupBy(*key, "industry").agg(
        F.count(F.lit(1)).alias("companies"), F.sum(F.col("value").cast(TOTAL)).alias("total"))
    levels = [F.struct(F.lit(level).alias("level"), F.substring("industry", 1, digits).alias("code"))
              for level, digits in LEVELS.items()]
    everyone = F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("code"))
    listed = F.when(F.col("industry").isNull(), F.array(everyone)).otherwise(F.array(*levels, everyone))
    return by_industry.select(*key, F.explode(listed).alias("at"), "companies", "total").groupBy(
        *key, "at.level", "at.code").agg(F.sum("companies").alias("companies"), F.sum("total").cast(TOTAL).alias("total"))


def span_of(start: Column, end: Column) -> Column:
    """'instant', 'quarter' or 'year' by the length of a period; null for other lengths."""
    days = F.date_diff(end, start) + 1
    return (F.when(start.isNull(), "instant").when(days.between(*QUARTER_DAYS), "quarter")
            .when(days.between(*YEAR_DAYS), "year"))


def facts_as_of(versions: DataFrame, filings: DataFrame) -> DataFrame:
    """For each filing, the latest period of each concept, unit and span known on its day, with the value of that day.

    A version of a fact counts from the day it was filed or its period ended,
    whichever is later. Walking through the days of one concept, the latest
    period so far is the answer for every filing passed, so no filing is
    compared with every version.
    """
    key = ["cik", "concept", "unit", "span"]
    known = versions.withColumn("span", span_of(F.col("period_start"), F.col("period_end"))).filter(
        F.col("span").isNotNull() & F.col("period_end").isNotNull()).select(
        *key, F.greatest("known_from", "period_end").alias("day"),
        F.struct("period_end", "period_start", "known_from", "value", F.col("accession").alias("fact_accession")).alias("fact"))
    since = known.groupBy(*key).agg(F.min("day").alias("since"))
    dated = filings.filter(F.col("filing_date").isNotNull()).select("cik", "filing_pos", "accession", "filing_date")
    asked = since.join(dated, "cik").filter("since <= filing_date").select(
        *key, F.col("filing_date").alias("day"), F.struct("filing_pos", "accession").alias("filing"))
    days = known.withColumn("filing", F.lit(None).cast(asked.schema["filing"].dataType)).unionByName(
        asked.withColumn("fact", F.lit(None).cast(known.schema["fact"].dataType)))
    # On one day, versions come before the filings.
    so_far = Window.partitionBy(*key).orderBy("day", F.col("filing").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("fact", F.max("fact").over(so_far)).filter("filing is not null").select(
        "cik", "filing.filing_pos", "filing.accession", F.col("day").alias("filing_date"), "concept", "unit", "span",
        "fact.period_start", "fact.period_end", "fact.value", "fact.fact_accession", "fact.known_from")


def financial_ratios(flat: DataFrame) -> DataFrame:
    """Margins, returns, liquidity, debt and growth of each company, currency and quarter end.

    ``flat`` is flatten_facts with the landed ``start``. Flows are sums of the
    last four quarters, balances the value filed last for the day. A ratio is
    null without both amounts or with a divisor that isn't above zero.
    """
    money = flat.filter(is_currency())
    years = trailing_years(discrete_quarters(money.filter(F.col("concept").isin(*FLOWS))))
    balances = money.filter(F.col("start").isNull() & F.col("period_end").isNotNull() & F.col("concept").isin(*BALANCES))
    balances = balances.groupBy("cik", "concept", "unit", "period_end").agg(
        F.max(F.struct("filed", "item_pos", "value"))["value"].alias("value"))
    day = ["cik", "unit", "period_end"]
    # The revenues of the year that ends where another begins are found by that year's end.
    before = years.filter("concept = 'Revenues'").select(
        "cik", "unit", F.col("period_end").alias("_before"), F.col("value").alias("earlier_revenues"))
    amounts = years.select(*day, "concept", "value", "period_start").unionByName(
        balances.select(*day, "concept", "value"), allowMissingColumns=True).groupBy(*day).agg(
        *[F.max(F.when(F.col("concept") == name, F.col("value"))).alias(name) for name in FLOWS + BALANCES],
        F.date_sub(F.max(F.when(F.col("concept") == "Revenues", F.col("period_start"))), 1).alias("_before"))

    def ratio(name: str) -> Column:
        part, whole = (F.col(amount).cast("double") for amount in RATIOS[name])
        return F.when(whole > 0, part / whole - (1 if name == "revenue_growth" else 0)).alias(name)

    found = amounts.join(before, ["cik", "unit", "_before"], "left").select(*day, *map(ratio, RATIOS))
    return found.filter(F.coalesce(*RATIOS).isNotNull())
