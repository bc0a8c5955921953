"""Statement extraction from the cell table.

The cell table (one row per th/td of each page) is parsed once and written;
lines, dates, units, amounts and checks below are built-in expressions and
aggregates over it, keyed by page. ``statement_pages`` applies the same rules
inside one row per page, so that whole filings are extracted without shuffles.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import (
    AMOUNT, concept_from_onclick, digits_and_dots, dot_count, statement_date,
)

PAGE = ["cik", "accession", "file_name"]
VALUE_CLASSES = ("text", "nump", "num")

REJECT_REASONS = ("no_report", "no_page", "bad_date", "bad_row", "bad_number", "too_many_cells", "empty")


def _has_class(name: str):
    return F.array_contains(F.col("classes"), name)


def statement_lines(cells: DataFrame) -> DataFrame:
    """Lines: rows holding a td of class pl that contains an anchor, numbered in page order.

    concept comes from the first such anchor's onclick; null when it has no
    onclick. Lines without value cells keep their number.
    """
    anchors = cells.filter((F.col("tag") == "td") & _has_class("pl") & F.col("has_anchor"))
    # Numbered first and grouped by row_seq, which each row of a page has for itself: one shuffle and one sort serve both.
    w = Window.partitionBy(*PAGE).orderBy("row_seq")
    numbered = anchors.withColumn("line_pos", F.dense_rank().over(w) - 1)
    lines = numbered.groupBy(*PAGE, "row_seq").agg(
        F.min_by("onclick", "cell_seq").alias("onclick"),
        *[F.min(name).alias(name) for name in ("table_pos", "row_pos", "line_pos")],
    )
    return lines.select(
        *PAGE, "table_pos", F.col("row_pos").alias("tr_pos"), F.col("line_pos").alias("row_pos"),
        concept_from_onclick("onclick").alias("concept"),
        F.col("onclick").isNull().alias("missing_onclick"),
    )


def statement_cells(cells: DataFrame, lines: DataFrame) -> DataFrame:
    """Value cells (td of class text, nump or num) of each line, numbered col_pos from 0."""
    # Numbered before the join, which needs the same shuffle and sort.
    w = Window.partitionBy(*PAGE, "table_pos", "tr_pos").orderBy("cell_seq")
    values = cells.filter(
        (F.col("tag") == "td") & F.arrays_overlap(F.col("classes"), F.array(*map(F.lit, VALUE_CLASSES)))
    ).select(
        *PAGE, "table_pos", F.col("row_pos").alias("tr_pos"), "cell_seq", "text",
        F.when(_has_class("text"), "text").when(_has_class("nump"), "nump").otherwise("num").alias("cell_class"),
    ).withColumn("col_pos", (F.row_number().over(w) - 1).cast("int"))
    joined = values.join(lines.select(*PAGE, "table_pos", "tr_pos", "row_pos", "concept"),
                         PAGE + ["table_pos", "tr_pos"])
    return joined.select(*PAGE, "row_pos", "col_pos", "concept", "cell_class", F.col("text").alias("raw"))


def statement_periods(cells: DataFrame) -> DataFrame:
    """Ordered dates of each page: th of class th whose first div holds one non-empty string."""
    dates = cells.filter(
        (F.col("tag") == "th") & _has_class("th") & F.col("div_string").isNotNull()
        & (F.col("div_string") != "")
    )
    w = Window.partitionBy(*PAGE).orderBy("cell_seq")
    return dates.select(
        *PAGE, (F.row_number().over(w) - 1).cast("int").alias("col_pos"),
        F.col("div_string").alias("raw"), statement_date("div_string").alias("period_end"),
    )


def statement_units(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Scale of each page from the first th of its first table.

    multiplier: 1 for 'in Thousands', else 1000 for 'in Millions', else 1.
    scale: 'mixed' when both appear or 'unless otherwise specified' does,
    else thousands, millions or unstated. Pages with no th are unstated.
    """
    header = cells.filter((F.col("tag") == "th") & (F.col("table_pos") == 0)).groupBy(*PAGE).agg(
        F.min_by("text", "cell_seq").alias("header")
    )
    return pages.select(*PAGE).join(header, PAGE, "left").select(*PAGE, *_unit(F.col("header")))


def _unit(header: Column) -> tuple[Column, Column]:
    """The scale and the multiplier that a page's first header cell states."""
    h = F.coalesce(header, F.lit(""))
    thousands, millions = h.contains("in Thousands"), h.contains("in Millions")
    return (
        F.when((thousands & millions) | h.contains("unless otherwise specified"), "mixed")
        .when(thousands, "thousands").when(millions, "millions").otherwise("unstated").alias("scale"),
        F.when(thousands, 1).when(millions, 1000).otherwise(1).cast("int").alias("multiplier"),
    )


def _amount(digits: Column, cell_class: Column, multiplier: Column) -> tuple[Column, Column]:
    """The signed, scaled number of a value cell with these digits and dots, and whether it holds more than one dot."""
    bad = (cell_class != "text") & (dot_count(digits) > 1)
    # Three more decimals than the result keeps, so that no digit is lost before scaling to thousands.
    number = digits.try_cast("decimal(31,9)")
    sign = F.when(cell_class == "nump", 1).otherwise(-1)
    scaled = (number * (sign * multiplier).cast("decimal(5,0)")).try_cast(AMOUNT)
    return F.when((cell_class == "text") | (digits == "") | bad, None).otherwise(scaled).cast(AMOUNT).alias("value"), bad.alias("bad")


def statement_amounts(stmt_cells: DataFrame, units: DataFrame) -> DataFrame:
    """Signed, scaled numbers: digits and dots kept, sign from the class, times the page multiplier.

    Class text or no digits give null; more than one dot gives null with bad set.
    """
    return stmt_cells.join(units.select(*PAGE, "multiplier"), PAGE, "left").select(
        *PAGE, "row_pos", "col_pos", *_amount(digits_and_dots("raw"), F.col("cell_class"), F.col("multiplier")))


def page_checks(lines: DataFrame, stmt_cells: DataFrame, periods: DataFrame,
                amounts: DataFrame, pages: DataFrame) -> DataFrame:
    """Per page, the first parse failure: bad_date, bad_row, bad_number, too_many_cells or empty."""
    date_stats = periods.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("n_dates"), F.max(F.col("period_end").isNull().cast("int")).alias("bad_date")
    )
    row_stats = lines.groupBy(*PAGE).agg(F.max(F.col("missing_onclick").cast("int")).alias("bad_row"))
    cell_stats = stmt_cells.groupBy(*PAGE).agg(
        F.max(F.col("col_pos") + 1).alias("max_cells"), F.count(F.lit(1)).alias("n_cells")
    )
    number_stats = amounts.groupBy(*PAGE).agg(F.max(F.col("bad").cast("int")).alias("bad_number"))
    checks = (
        pages.select(*PAGE).join(date_stats, PAGE, "left").join(row_stats, PAGE, "left")
        .join(cell_stats, PAGE, "left").join(number_stats, PAGE, "left")
    )
    n_dates = F.coalesce(F.col("n_dates"), F.lit(0))
    return checks.select(
        *PAGE,
        F.when(F.col("bad_date") == 1, "bad_date")
        .when(F.col("bad_row") == 1, "bad_row")
        .when(F.col("bad_number") == 1, "bad_number")
        .when(F.col("max_cells") > n_dates, "too_many_cells")
        .when(F.coalesce(F.col("n_cells"), F.lit(0)) == 0, "empty")
        .alias("reason"),
    )


def statement_pages(rows: DataFrame) -> DataFrame:
    """One row per page of ``rows`` (``sources.pages.page_rows``): all that the functions above find on it.

    Columns: the page key, scale, reason (the first parse failure, else null),
    dates (of its date columns) and lines, those with value cells only: row_pos,
    concept and values, one per date column, null where the line is short.
    """
    def is_anchor(cell):
        return (cell["tag"] == "td") & F.array_contains(cell["classes"], "pl") & cell["has_anchor"]

    def is_value(cell):
        return (cell["tag"] == "td") & reduce(or_, [F.array_contains(cell["classes"], name) for name in VALUE_CLASSES])

    def is_date(cell):
        return (cell["tag"] == "th") & F.array_contains(cell["classes"], "th") & (cell["div_string"] != "")

    def line(row):
        onclick = F.filter(row["cells"], is_anchor)[0]["onclick"]
        values = F.transform(F.filter(row["cells"], is_value), lambda cell: F.struct(
            digits_and_dots(cell["text"]).alias("digits"), F.when(F.array_contains(cell["classes"], "text"), "text")
            .when(F.array_contains(cell["classes"], "nump"), "nump").otherwise("num").alias("cell_class")))
        return F.struct(concept_from_onclick(onclick).alias("concept"), onclick.isNull().alias("missing_onclick"),
                        values.alias("cells"))

    def in_page_order(chosen, text: str):
        """The ``text`` of chosen cells of all rows; a nested table's cells lie between those of its row."""
        return F.sort_array(F.flatten(F.transform(chosen, lambda row: F.transform(
            row["cells"], lambda cell: F.struct(cell["cell_seq"], cell[text].alias("text"))))))

    dates = F.transform("rows", lambda row: F.struct(F.filter(row["cells"], is_date).alias("cells")))
    headers = F.transform(F.filter("rows", lambda row: row["table_pos"] == 0), lambda row: F.struct(
        F.filter(row["cells"], lambda cell: cell["tag"] == "th").alias("cells")))
    found = rows.select(
        *PAGE, F.transform(F.filter("rows", lambda row: F.exists(row["cells"], is_anchor)), line).alias("lines"),
        F.transform(in_page_order(dates, "div_string"), lambda date: statement_date(date["text"])).alias("dates"),
        F.get(in_page_order(headers, "text"), F.lit(0))["text"].alias("header"),
    ).select(*PAGE, "lines", "dates", *_unit(F.col("header")))
    valued = found.withColumn("lines", F.transform("lines", lambda line, i: F.struct(
        i.alias("row_pos"), line["concept"].alias("concept"), line["missing_onclick"].alias("missing_onclick"),
        F.transform(line["cells"], lambda cell: F.struct(
            *_amount(cell["digits"], cell["cell_class"], F.col("multiplier")))).alias("cells"))))
    reason = (
        F.when(F.exists("dates", lambda date: date.isNull()), "bad_date")
        .when(F.exists("lines", lambda line: line["missing_onclick"]), "bad_row")
        .when(F.exists("lines", lambda line: F.exists(line["cells"], lambda cell: cell["bad"])), "bad_number")
        .when(F.exists("lines", lambda line: F.size(line["cells"]) > F.size("dates")), "too_many_cells")
        .when(~F.exists("lines", lambda line: F.size(line["cells"]) > 0), "empty")
    )
    filled = F.transform(F.filter("lines", lambda line: F.size(line["cells"]) > 0), lambda line: F.struct(
        line["row_pos"].alias("row_pos"), line["concept"].alias("concept"),
        F.transform("dates", lambda date, i: F.get(line["cells"], i)["value"]).alias("values")))
    return valued.select(*PAGE, "scale", reason.alias("reason"), "dates", filled.alias("lines"))


def without_repeats(lines: Column, by_concept: bool = False) -> Column:
    """The ``lines`` of a page less those that ``dedup_statement_rows`` drops."""
    def repeats(line, earlier):
        same = earlier["values"].eqNullSafe(line["values"])
        return same & earlier["concept"].eqNullSafe(line["concept"]) if by_concept else same

    return F.filter(lines, lambda line, i: ~F.exists(F.slice(lines, F.lit(1), i), lambda earlier: repeats(line, earlier)))


def statement_rows(pages: DataFrame, *keys: str) -> DataFrame:
    """Each line of ``pages`` (``statement_pages`` with more columns) at each date column, beside ``keys``."""
    lines = pages.select(*keys, "scale", "dates", F.explode("lines").alias("line"))
    cells = lines.select(*keys, "scale", "line.row_pos", "line.concept", F.posexplode(
        F.arrays_zip(F.col("dates").alias("period_end"), F.col("line.values").alias("value"))).alias("col_pos", "cell"))
    return cells.select(*keys, "row_pos", "col_pos", "concept", "cell.period_end", "cell.value", "scale")


def statement_rejects(wanted: DataFrame, resolved: DataFrame, landed: DataFrame,
                      checks: DataFrame) -> DataFrame:
    """The first failing reason of each wanted (cik, accession, statement); passing ones give no row.

    ``wanted`` lists filing and statement pairs, ``resolved`` the located
    files, ``landed`` the page keys that exist and ``checks`` the per-page
    parse failures.
    """
    located = wanted.join(resolved.select("cik", "accession", "statement", "file_name"),
                          ["cik", "accession", "statement"], "left")
    landed_keys = landed.select(*PAGE).distinct().withColumn("_landed", F.lit(True))
    with_page = located.join(landed_keys, PAGE, "left").join(checks, PAGE, "left")
    reason = (
        F.when(F.col("file_name").isNull(), "no_report")
        .when(F.col("_landed").isNull(), "no_page")
        .otherwise(F.col("reason"))
    )
    return with_page.select("cik", "accession", "statement", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def align_periods(stmt_cells: DataFrame, periods: DataFrame, amounts: DataFrame,
                  units: DataFrame) -> DataFrame:
    """Each line paired with every date column of its page; a short line gets nulls.

    Output is per page; a page has few date columns, so the pairing grows
    linearly with the lines.
    """
    lines = stmt_cells.groupBy(*PAGE, "row_pos").agg(F.first("concept").alias("concept"))
    grid = lines.join(periods.select(*PAGE, "col_pos", "period_end"), PAGE)
    return grid.join(amounts.select(*PAGE, "row_pos", "col_pos", "value"),
                     PAGE + ["row_pos", "col_pos"], "left").join(
        units.select(*PAGE, "scale"), PAGE, "left"
    ).select(*PAGE, "row_pos", "col_pos", "concept", "period_end", "value", "scale")


def dedup_statement_rows(aligned: DataFrame, key, by_concept: bool = False) -> DataFrame:
    """Drop a line whose whole value vector (over all date columns) equals an earlier line's.

    The concept is ignored unless ``by_concept``; nulls equal nulls. ``key``
    names the page columns, e.g. (cik, accession, statement).
    """
    key = list(key)
    vectors = aligned.groupBy(*key, "row_pos").agg(
        F.sort_array(F.collect_list(F.struct("col_pos", "value"))).alias("vector"),
        F.first("concept").alias("concept"),
    )
    group = key + ["vector"] + (["concept"] if by_concept else [])
    kept = vectors.groupBy(*group).agg(F.min("row_pos").alias("row_pos")).select(*key, "row_pos")
    return aligned.join(kept, key + ["row_pos"], "left_semi")
