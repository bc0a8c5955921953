"""The streaming page intake: new landings parsed once, replays and repeated pages add nothing."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerspark.functions.html_cells import CELL_DDL
from ledgerspark.plans import jobs
from ledgerspark.session import run_dir
from ledgerspark.sources.pages import PAGE_DDL, page_cells, parsed_pages
from ledgerspark.streaming import page_intake
from ledgerspark.streaming.batch_store import BatchStore
from ledgerspark.streaming.facts_intake import LANDED_DDL, current_facts, restatements, start_facts_intake, take_in_facts
from ledgerspark.streaming.page_intake import page_register, start_page_intake, stored_cells, take_in_pages


def page(concept: str, value: str) -> str:
    # A made-up statement page for the test.
    return (f'<table><tr><th class="th"><div>Dec. 31, 2023</div></th></tr>'
            f'<tr><td class="pl"><a onclick="show(this, \'defref_us-gaap_{concept}\', window);">{concept}</a></td>'
            f'<td class="nump">{value}</td></tr></table>')


CELL_COLUMNS = [part.strip().split(" ")[0] for part in CELL_DDL.split(",")]


def rows(df):
    return sorted(map(tuple, df.select(*CELL_COLUMNS).collect()), key=repr)


def registered(spark, store):
    return {tuple(r) for r in page_register(spark, store).collect()}


def test_intake_parses_each_landed_page_once(spark):
    landing, store = run_dir(spark, "landing"), run_dir(spark, "intake")
    first = [("c1", "a1", "R2.htm", page("Assets", "5")), ("c1", "a1", "R2.htm", page("Assets", "5")),
             ("c2", "b1", "R4.htm", page("Revenues", "7")), ("c4", "e1", "R2.htm", "no table")]
    second = [("c2", "b1", "R4.htm", page("Revenues", "7")), ("c3", "d1", "R2.htm", page("Assets", "9")),
              ("c4", "e1", "R2.htm", "no table")]
    spark.createDataFrame(first, PAGE_DDL).write.mode("append").parquet(landing)
    start_page_intake(spark, landing, store).awaitTermination(120)
    assert stored_cells(spark, store).select("cik").distinct().count() == 2
    spark.createDataFrame(second, PAGE_DDL).write.mode("append").parquet(landing)
    start_page_intake(spark, landing, store).awaitTermination(120)
    expected = page_cells(parsed_pages(spark, spark.createDataFrame(first + second, PAGE_DDL)))
    assert rows(stored_cells(spark, store)) == rows(expected)
    assert registered(spark, store) == {("c1", "a1", "R2.htm", 2, 3), ("c2", "b1", "R4.htm", 2, 3),
                                        ("c3", "d1", "R2.htm", 1, 3), ("c4", "e1", "R2.htm", 2, 0)}


def test_replayed_batch_adds_nothing(spark, monkeypatch):
    store = run_dir(spark, "replay")
    batch = spark.createDataFrame([("c1", "a1", "R2.htm", page("Assets", "5")), ("c4", "e1", "R2.htm", "")], PAGE_DDL)
    take_in_pages(batch, 0, store)
    once, pages = rows(stored_cells(spark, store)), registered(spark, store)
    assert len(once) == 3

    def fail(_):
        raise AssertionError("a page was parsed again")

    monkeypatch.setattr(page_intake, "page_cells", fail)
    take_in_pages(batch, 0, store)
    assert rows(stored_cells(spark, store)) == once
    assert registered(spark, store) == pages


def test_intake_of_the_landed_pages_equals_the_batch_cell_table(spark, data_root):
    where, store = str(data_root / "odd"), run_dir(spark, "intake")
    register = {tuple(r) for r in jobs.page_intake(spark, where, store).collect()}
    assert {tuple(r) for r in jobs.page_intake(spark, where, store).collect()} == register
    public = ["cik", "accession", "file_name", "table_pos", "row_pos", "cell_pos", "tag", "classes", "text",
              "div_text", "onclick"]
    cells = jobs.page_cells(spark, where).select(*public).collect()
    got = sorted(map(tuple, stored_cells(spark, store).select(*public).collect()), key=repr)
    assert got == sorted(map(tuple, cells), key=repr)
    expected = {}
    for r in spark.read.parquet(f"{where}/report_pages.parquet").select("cik", "accession", "file_name").collect():
        expected[tuple(r)] = expected.get(tuple(r), 0) + 1
    counts = {}
    for r in cells:
        counts[tuple(r)[:3]] = counts.get(tuple(r)[:3], 0) + 1
    assert register == {(*key, landings, counts.get(key, 0)) for key, landings in expected.items()}


def test_a_batch_that_failed_halfway_is_taken_in_whole(spark, monkeypatch):
    store = run_dir(spark, "crash")
    batch = spark.createDataFrame([("c1", "a1", "R2.htm", page("Assets", "5")), ("c4", "e1", "R2.htm", "")], PAGE_DDL)

    def crash(*_):
        raise RuntimeError("the driver is gone")

    with monkeypatch.context() as patch:
        patch.setattr(BatchStore, "commit", crash)
        with pytest.raises(RuntimeError):
            take_in_pages(batch, 0, store)
    assert rows(stored_cells(spark, store)) == [] and registered(spark, store) == set()
    take_in_pages(batch, 0, store)
    assert registered(spark, store) == {("c1", "a1", "R2.htm", 1, 3), ("c4", "e1", "R2.htm", 1, 0)}
    assert len(rows(stored_cells(spark, store))) == 3


def observation(value: int, filed: str | None, item_pos: int = 0, start: str | None = None, concept: str = "Assets"):
    # A made-up observation of one company's assets.
    return (7, "Acme", "us-gaap", concept, "Label", "USD", 0, item_pos, start, "2023-12-31", Decimal(value), "1-23-4", 2023, "FY",
            "10-K", filed, None)


def test_facts_stay_current_in_any_order_of_landing(spark):
    landings = [[observation(5, "2024-02-01"), observation(5, "2024-02-01", 1)], [observation(6, "2025-02-01", 2)],
                [observation(4, None), observation(9, "2024-05-01", start="2023-01-01")], [observation(6, "2025-02-01", 3)]]
    results = []
    for order in ([0, 1, 2, 3], [3, 2, 1, 0]):
        store = run_dir(spark, "facts")
        for batch_id, landing in enumerate(order):
            for _ in range(2):  # Each batch is replayed.
                take_in_facts(spark.createDataFrame(landings[landing], LANDED_DDL), batch_id, store)
        results.append({(str(r.period_start), int(r.value), str(r.filed), r.observations, r.distinct_values)
                        for r in current_facts(spark, store).collect()})
        changes = [(int(r.old_value), int(r.new_value), r.batch) for r in restatements(spark, store).collect()]
        assert changes == ([(5, 6, 1)] if order[0] == 0 else [])
    assert results[0] == results[1] == {("None", 6, "2025-02-01", 5, 3), ("2023-01-01", 9, "2024-05-01", 1, 1)}


def test_restarted_facts_intake_takes_in_only_new_files(spark):
    landing, store = run_dir(spark, "landing"), run_dir(spark, "facts")
    for value, filed in ((5, "2024-02-01"), (6, "2025-02-01")):
        spark.createDataFrame([observation(value, filed)], LANDED_DDL).write.mode("append").parquet(landing)
        for _ in range(2):
            start_facts_intake(spark, landing, store).awaitTermination(120)
    assert [(int(r.value), r.observations) for r in current_facts(spark, store).collect()] == [(6, 2)]
    assert restatements(spark, store).count() == 1
