"""Landed report pages: compaction and the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import html_cells

PAGE_KEY = ["cik", "accession", "file_name"]
PAGE_DDL = "cik string, accession string, file_name string, content string"


def distinct_pages(report_pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (cik, accession, file_name); repeated landings of a page are identical.

    The deduplication combines copies map-side before its shuffle, so even a
    page landed a great many times reaches one task as at most one copy per
    input partition. With ``partitions`` the distinct pages are then hashed
    into that many partitions by page key; when that equals the shuffle
    partitions Spark reuses the deduplication's shuffle for it.
    """
    pages = report_pages.select(*PAGE_KEY, "content").dropDuplicates(PAGE_KEY)
    if partitions:
        pages = pages.repartition(partitions, *PAGE_KEY)
    return pages


# Most located page keys joined by broadcast: about 15 MB of (cik, accession, file_name).
PAGE_KEYS_BROADCAST_ROWS = 200_000


def select_pages(spark: SparkSession, report_pages: DataFrame, keys: DataFrame, spread: bool = True) -> DataFrame:
    """Distinct landed pages whose (cik, accession, file_name) is in ``keys``.

    A key set of at most PAGE_KEYS_BROADCAST_ROWS rows (counted first) is
    broadcast, so only the selected pages are shuffled, once, to collapse
    copies and, with ``spread``, to spread the parse (``parse_parallelism``).
    A larger key set is joined by a shuffle on the page key, which the
    deduplication of the selected pages then reuses, so either way the HTML
    crosses the network once and only wanted pages are deduplicated.
    """
    from ledgerspark.session import parse_parallelism

    keys = keys.select(*PAGE_KEY)
    # The row count bounds the distinct keys and needs no shuffle.
    small = keys.count() <= PAGE_KEYS_BROADCAST_ROWS
    keys = keys.distinct()
    pages = report_pages.select(*PAGE_KEY, "content")
    if small:
        chosen = pages.join(F.broadcast(keys), PAGE_KEY, "left_semi")
        return distinct_pages(chosen, parse_parallelism(spark, report_pages) if spread else None)
    return distinct_pages(pages.join(keys, PAGE_KEY, "left_semi"))


def compact_report_pages(spark: SparkSession, report_pages: DataFrame, store_path: str) -> DataFrame:
    """Write the landed pages as one compacted table at ``store_path`` and return it.

    The deduplication's own shuffle by page key decides the files, which
    adaptive execution sizes by bytes; within a file pages are sorted by
    company, filing and file name, so row-group statistics prune scans by
    company. Only that one shuffle moves the HTML.
    """
    pages = distinct_pages(report_pages).sortWithinPartitions(*PAGE_KEY)
    pages.write.mode("overwrite").parquet(store_path)
    return spark.read.schema(PAGE_DDL).parquet(store_path)


def parsed_pages(spark: SparkSession, report_pages: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Distinct pages spread for parsing (see ``parse_parallelism``).

    ``source`` is the scan of the landed page table that ``report_pages``
    is selected from; without it ``report_pages`` must be that scan itself.
    """
    from ledgerspark.session import parse_parallelism

    return distinct_pages(report_pages, parse_parallelism(spark, report_pages if source is None else source))


def page_cells(pages: DataFrame) -> DataFrame:
    """Every th and td of every page as a row (the one Python step, via mapInArrow).

    Columns: the page key, table_pos (document order of the innermost
    table), row_pos (tr order in that table), cell_pos (order in the row),
    row_seq and cell_seq (document order of the tr and of the cell), tag,
    classes, text (entities decoded, white space kept), div_text (text of
    the first div), div_string (the first div's single string, if it holds
    exactly one), onclick (of the first a) and has_anchor.
    """
    return pages.select(*PAGE_KEY, "content").mapInArrow(
        html_cells.cells_from_batches, html_cells.CELL_DDL
    )


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per page with its table rows in order, each an array of its cells.

    The same cells as in ``page_cells``. Rules that look at one page at a time
    work inside this row and need no shuffle.
    """
    return pages.select(*PAGE_KEY, "content").mapInArrow(html_cells.rows_from_batches, html_cells.ROW_DDL)


def page_cells_output(cells: DataFrame) -> DataFrame:
    """The public columns of the cell table."""
    return cells.select(
        *PAGE_KEY, "table_pos", "row_pos", "cell_pos", "tag", "classes", "text", "div_text", "onclick"
    )
