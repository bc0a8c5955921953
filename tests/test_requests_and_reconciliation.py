"""Statements of named filings, amounts checked against facts, and stores that build only what is missing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import fact_series
from ledgerspark.plans import filing_data, jobs
from ledgerspark.session import run_dir


def test_latest_filing_of_each_request(spark, data_root):
    where = str(data_root / "odd")
    latest = {(r.cik, r.form): r.accession for r in jobs.latest_filing(spark, where).collect()}
    statements = {}
    for r in jobs.filing_statements(spark, where).collect():
        statements.setdefault((r.cik, r.accession), []).append(tuple(r))
    expected = set()
    for r in jobs.resolve_tickers(spark, where).collect():
        for row in statements.get((r.cik, latest.get((r.cik, r.form_norm))), ()):
            expected.add((r.request_id, *row))
    assert expected
    got = [tuple(r) for r in jobs.requested_statements(spark, where).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_a_named_filing_parses_only_its_own_pages(spark, data_root, monkeypatch):
    where = str(data_root / "sf0.001")
    request = next(r for r in jobs.resolve_tickers(spark, where).orderBy("request_id").collect() if r.cik)
    named = jobs.filing_statements(spark, where).filter(
        (F.col("cik") == request.cik) & (F.col("statement") == "income_statement"))
    accession = named.agg({"accession": "min"}).first()[0]
    parsed = []
    whole = filing_data.pages_src.page_rows

    def record(pages):
        parsed.extend((r.cik, r.accession) for r in pages.select("cik", "accession").collect())
        return whole(pages)

    monkeypatch.setattr(filing_data.pages_src, "page_rows", record)
    dashed = f"{accession[:10]}-{accession[10:12]}-{accession[12:]}"
    only = spark.createDataFrame([(request.request_id,)], "request_id bigint")
    got = jobs.requested_statements(spark, where, {request.request_id: dashed}, ["income_statement"]).join(
        only, "request_id").drop("request_id").collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in named.filter(named.accession == accession).collect()}
    assert parsed.count((request.cik, accession)) == 1


def test_reconciliation_follows_the_printed_unit(spark):
    def amount(row, concept, value, scale):
        return "c", "a", "income_statement", row, 0, f"us-gaap_{concept}", "2023-12-31", Decimal(value), scale

    statements = spark.createDataFrame([
        amount(0, "Sales", "1234", "thousands"), amount(1, "Costs", "1234", "thousands"),
        amount(2, "Profit", "5000", "millions"), amount(3, "PerShare", "1000", "millions"),
        amount(4, "Sales", "1", "mixed"), amount(5, "Absent", "1", "unstated"), amount(6, "Fees", "12.5", "unstated"),
    ], "cik string, accession string, statement string, row_pos int, col_pos int, concept string, period_end string, "
       "value decimal(28,6), scale string").withColumn("period_end", F.col("period_end").cast("date"))
    facts = spark.createDataFrame([
        ("c", "a", "Sales", "USD", "2023-12-31", Decimal("-1234500")), ("c", "a", "Costs", "USD", "2023-12-31", Decimal("1234501")),
        ("c", "a", "Profit", "EUR", "2023-12-31", Decimal("5499999")), ("c", "a", "PerShare", "USD/shares", "2023-12-31", Decimal("1.005")),
        ("c", "a", "Fees", "USD", "2023-12-31", Decimal("12.504")), ("c", "b", "Absent", "USD", "2023-12-31", Decimal("1")),
    ], "cik string, accession string, concept string, unit string, period_end string, value decimal(28,6)"
    ).withColumn("period_end", F.col("period_end").cast("date"))
    got = {r.row_pos: r.status for r in fact_series.reconcile_statements(statements, facts).collect()}
    assert got == {0: "agrees", 1: "differs", 2: "agrees", 3: "agrees", 4: "unclear", 5: "no_fact", 6: "agrees"}


def test_reconciliation_shuffles_once_and_keeps_repeated_and_undated_amounts(spark):
    line = ("c", "a", "income_statement", 0, 0, "us-gaap_Sales", "2023-12-31", Decimal(5), "unstated")
    undated = (*line[:3], 1, *line[4:6], None, *line[7:])
    statements = spark.createDataFrame([line, line, undated], "cik string, accession string, statement string, row_pos int, "
        "col_pos int, concept string, period_end string, value decimal(28,6), scale string"
    ).withColumn("period_end", F.col("period_end").cast("date"))
    facts = spark.createDataFrame([("c", "a", "Sales", "USD", day, Decimal(5)) for day in ("2023-12-31", "2023-12-31", None)],
        "cik string, accession string, concept string, unit string, period_end string, value decimal(28,6)"
    ).withColumn("period_end", F.col("period_end").cast("date"))
    checked = fact_series.reconcile_statements(statements, facts)
    assert sorted((r.row_pos, r.concept, r.status) for r in checked.collect()) == [
        (0, "us-gaap_Sales", "agrees"), (0, "us-gaap_Sales", "agrees"), (1, "us-gaap_Sales", "no_fact")]
    plan = fact_series.reconcile_statements(statements, facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_second_timeline_builds_nothing(spark, data_root, monkeypatch):
    where, store = str(data_root / "sf0.001"), run_dir(spark, "timeline-test")
    first = {tuple(r) for r in jobs.income_timeline(spark, where, store).collect()}
    stored = spark.read.parquet(f"{store}/history").count()
    missing = []
    build = jobs._written_history

    def record(data, companies=None, *rest, **named):
        missing.append({r.cik for r in companies.select("cik").collect()})
        return build(data, companies, *rest, **named)

    monkeypatch.setattr(jobs, "_written_history", record)
    assert {tuple(r) for r in jobs.income_timeline(spark, where, store).collect()} == first
    assert spark.read.parquet(f"{store}/history").count() == stored > 0
    calendars = {r.ticker for r in spark.read.parquet(f"{store}/calendars").collect()}
    # Companies with fewer than three quarters have no calendar to store and are looked at again.
    asked = {r.cik: r.ticker_norm for r in jobs.resolve_tickers(spark, where).collect()}
    assert not {asked[cik] for cik in missing[0]} & calendars


def test_second_backfill_builds_nothing(spark, data_root):
    where, store = str(data_root / "sf0.001"), run_dir(spark, "backfill-test")
    assert any(r.built for r in jobs.backfill_statements(spark, where, store).collect())
    assert not any(r.built for r in jobs.backfill_statements(spark, where, store).collect())
