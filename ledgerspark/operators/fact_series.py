"""Facts compared over time and across companies: frames, quarters, versions and peers.

A fact is a concept in a unit over a period. Filings repeat and restate facts;
its current value is the one filed last. Shuffle keys hold at least company,
concept and unit, or company, unit and frame, so one large filer spreads out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import AMOUNT

FACT = ["cik", "concept", "unit", "period_start", "period_end"]
QUARTER_DAYS = (61, 121)
YEAR_DAYS = (335, 395)


def is_currency(unit: str = "unit") -> Column:
    """Units of exactly three capital letters, such as USD; not shares or amounts per share."""
    return F.col(unit).rlike(r"\A[A-Z]{3}\z")


def calendar_frame(start: Column, end: Column, instant: Column) -> Column:
    """The calendar year or quarter that a fact's dates fall in, such as CY2023, CY2023Q1 or CY2023Q1I.

    Years and quarters go by the middle day of the period. An ``instant`` goes
    to the quarter end nearest to it, the earlier one on a tie. Periods of
    other lengths and unreadable dates give null.
    """
    def quarter(day: Column) -> Column:
        return F.concat(F.lit("CY"), F.year(day), F.lit("Q"), F.quarter(day))

    days = F.date_diff(end, start) + 1
    middle = F.date_add(start, F.floor(F.date_diff(end, start) / 2).cast("int"))
    this_quarter = F.trunc(end, "quarter")
    before, after = F.date_sub(this_quarter, 1), F.date_sub(F.add_months(this_quarter, 3), 1)
    nearest = F.when(F.date_diff(end, before) <= F.date_diff(after, end), before).otherwise(after)
    return (
        F.when(instant, F.concat(quarter(nearest), F.lit("I")))
        .when(days.between(*YEAR_DAYS), F.concat(F.lit("CY"), F.year(middle)))
        .when(days.between(*QUARTER_DAYS), quarter(middle))
    )


def facts_frames(flat: DataFrame) -> DataFrame:
    """One current fact per concept, unit, calendar frame and company.

    ``flat`` is flatten_facts with ``entity_name`` and the landed ``start``,
    which tells a fact without a start from one whose start is unreadable.
    """
    frame = calendar_frame(F.col("period_start"), F.col("period_end"), F.col("start").isNull())
    framed = flat.withColumn("frame", frame).filter(F.col("frame").isNotNull())
    latest = framed.groupBy("concept", "unit", "frame", "cik").agg(F.max(F.struct(
        "filed", "item_pos", "entity_name", "period_start", "period_end", "value", "accession")).alias("f"))
    return latest.select("concept", "unit", "frame", "cik", "f.entity_name", "f.period_start", "f.period_end",
                         "f.value", "f.accession")


def discrete_quarters(flat: DataFrame) -> DataFrame:
    """Single-quarter amounts, reported or derived from two periods that start on the same day.

    A nine-month and a six-month amount give the third quarter, a year and
    nine months the fourth. Only amounts in a currency add up that way.
    """
    periods = flat.filter(F.col("period_start") <= F.col("period_end")).groupBy(*FACT).agg(
        F.max(F.struct("filed", "item_pos", "value")).getField("value").alias("value"))
    days = F.date_diff("period_end", "period_start") + 1
    reported = periods.filter(days.between(*QUARTER_DAYS)).select(
        *FACT, "value", F.lit(True).alias("reported"), F.col("period_start").alias("since"))
    # Few periods of one fact start on the same day, so each group is a short list.
    series = ["cik", "concept", "unit", "period_start"]
    lists = periods.filter(is_currency()).groupBy(*series).agg(
        F.collect_list(F.struct("period_end", "value")).alias("all"))
    longer = lists.select(*series, "all", F.explode("all").alias("long"))
    pairs = longer.select(*series, "long", F.explode(F.filter("all", lambda short: F.date_diff(
        F.col("long.period_end"), short["period_end"]).between(*QUARTER_DAYS))).alias("short"))
    derived = pairs.select(
        "cik", "concept", "unit", F.date_add("short.period_end", 1).alias("period_start"), "long.period_end",
        (F.col("long.value") - F.col("short.value")).cast(AMOUNT).alias("value"),
        F.lit(False).alias("reported"), F.col("period_start").alias("since"))
    best = reported.unionByName(derived).groupBy(*FACT).agg(
        F.max(F.struct("reported", "since", "value")).alias("q"))
    return best.select(*FACT, "q.value", F.when(F.col("q.reported"), "reported").otherwise("derived").alias("basis"))


def fact_versions(flat: DataFrame) -> DataFrame:
    """Every value a fact has had, with the filing that gave it and the days between which it was current."""
    daily = flat.filter(F.col("filed").isNotNull()).groupBy(*FACT, "filed").agg(
        F.max(F.struct("item_pos", "value", "accession")).alias("f")
    ).select(*FACT, F.col("filed").alias("known_from"), "f.value", "f.accession")
    in_time = Window.partitionBy(*FACT).orderBy("known_from")
    changed = F.lag("known_from").over(in_time).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(in_time))
    return daily.withColumn("_changed", changed).filter("_changed").select(
        *FACT, F.row_number().over(in_time).cast("int").alias("version"), "value", "accession", "known_from",
        F.lead("known_from").over(in_time).alias("known_to"))


def peer_comparison(frames: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each amount as a share of the company's revenue or total assets, beside its industry's median share."""
    base = F.when(F.col("frame").endswith("I"), "Assets").otherwise("Revenues")
    statement = Window.partitionBy("cik", "unit", "frame")
    based = frames.filter(is_currency()).select("cik", "concept", "unit", "frame", "value").withColumn(
        "base", F.max(F.when(F.col("concept") == base, F.col("value"))).over(statement)).filter("base > 0")
    industries = submissions.filter(F.col("sic_description") != "").select(
        "cik", F.col("sic_description").alias("industry"))
    shares = based.join(industries, "cik").withColumn(
        "share", F.col("value").cast("double") / F.col("base").cast("double"))
    group = ["industry", "concept", "unit", "frame"]
    medians = shares.groupBy(*group).agg(
        F.count(F.lit(1)).alias("peers"), F.percentile("share", 0.5).alias("peer_median"))
    return shares.join(medians, group).select(
        "cik", "industry", "concept", "unit", "frame", "value", "share", "peers", "peer_median")


def reconcile_statements(statements: DataFrame, flat: DataFrame) -> DataFrame:
    """Whether each extracted us-gaap amount agrees with the facts of the same filing, concept and date.

    Pages print rounded numbers, so a fact in a currency may differ by half of
    the page's unit. Signs are ignored: pages show some lines reversed. Statuses
    are unclear (the page states no single unit), no_fact, agrees and differs.
    """
    prefix, filing = "us-gaap_", ["cik", "accession"]
    same_fact = [*filing, "period_end", "name"]
    amounts = statements.filter(F.col("value").isNotNull() & F.col("concept").startswith(prefix)).withColumn(
        "name", F.substr("concept", F.lit(len(prefix) + 1))).drop("concept")
    reported = flat.select(*filing, "period_end", F.col("concept").alias("name"), F.struct(
        is_currency().alias("currency"), F.abs("value").alias("value")).alias("fact")).dropna(subset=same_fact)
    # Amounts and facts meet in one shuffle, by filing: neighbouring rows stay neighbours and compress well. Its fixed
    # number of partitions keeps adaptive execution from merging them, by that small size, into too much to sort in memory.
    partitions = int(flat.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = amounts.unionByName(reported, allowMissingColumns=True).repartition(partitions, *filing)
    # A filing gives one concept on one date only a few values, so each set is small.
    joined = dealt.withColumn("facts", F.collect_set("fact").over(Window.partitionBy(*same_fact))).filter(
        F.col("fact").isNull()).withColumn("concept", F.concat(F.lit(prefix), "name"))
    size, millions = F.abs("value"), F.col("scale") == "millions"
    scaled = F.col("scale").isin("thousands", "millions")
    whole = F.when(scaled, size * 1000).otherwise(size)
    printed = F.when(millions, size * F.lit("0.001").cast("decimal(3,3)")).otherwise(size)
    cent = F.lit("0.005").cast("decimal(9,3)")
    half_unit = F.when(millions, F.lit(500_000)).when(scaled, F.lit(500)).otherwise(cent)
    agrees = F.exists("facts", lambda fact: F.when(fact["currency"], F.abs(fact["value"] - whole) <= half_unit)
                      .otherwise(F.abs(fact["value"] - printed) <= cent))
    status = (F.when(F.col("scale") == "mixed", "unclear").when(F.size("facts") == 0, "no_fact")
              .when(agrees, "agrees").otherwise("differs"))
    return joined.select("cik", "accession", "statement", "row_pos", "col_pos", "concept", "period_end", "value",
                         status.alias("status"))
