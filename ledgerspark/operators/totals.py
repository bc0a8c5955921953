"""Which lines of a statement add up to which total, and pages where they don't."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["cik", "form", "statement"]
PAGE = ["cik", "accession", "form", "statement"]


def find_totals(values: np.ndarray, unit: float) -> list[tuple[int, int, int]]:
    """Triples (total, line, sign) of a page's lines, given as one row of amounts per line with NaN for blanks.

    Going down the page, a line is a total if the nearest lines above it that
    no total has claimed yet add up to it in every column, or if the first of
    them less the others does. Printed amounts are rounded, so each line may
    be off by half a ``unit``. Lines of zeros prove nothing: a total needs two others.
    """
    free: list[int] = []
    found = []
    amounts = np.nan_to_num(values)
    for i, row in enumerate(values):
        there = ~np.isnan(row)
        if not there.any():
            continue
        if len(free) > 1 and row[there].any():
            # All runs of free lines at once: run n holds the n + 1 nearest.
            above = amounts[free[::-1]][:, there]
            sums = above.cumsum(axis=0)
            less = above.copy()
            less[1:] -= sums[:-1]
            slack = (np.arange(len(free)) + 2)[:, None] * unit / 2
            added = (np.abs(sums - row[there]) <= slack).all(axis=1)
            fits = added | (np.abs(less - row[there]) <= slack).all(axis=1)
            fits &= above.any(axis=1).cumsum() >= 2
            if fits.any():
                n = int(fits.argmax())
                parts = free[-n - 1:]
                found += [(i, part, 1 if added[n] or part == parts[0] else -1) for part in parts]
                del free[-n - 1:]
        free.append(i)
    return found


def _totals_of_pages(lines: pa.Array) -> pa.Array:
    """The triples of each page's cells, with lines named by their row_pos."""
    row_pos, col_pos, value, unit = (column.to_numpy(zero_copy_only=False) for column in lines.values.flatten())
    bounds = lines.offsets.to_numpy()
    out = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        rows, place = np.unique(row_pos[start:end], return_inverse=True)
        columns = col_pos[start:end]
        values = np.full((len(rows), 1 + columns.max()), np.nan)
        values[place, columns] = value[start:end]
        out.append([{"total": int(rows[a]), "line": int(rows[b]), "sign": sign} for a, b, sign in find_totals(values, unit[start])])
    return pa.array(out, pa.list_(pa.struct([("total", pa.int32()), ("line", pa.int32()), ("sign", pa.int32())])))


def statement_totals(statements: DataFrame) -> DataFrame:
    """One row per page and total: the lines that make it up, and whether they do so on this page.

    Each total's make-up is the one found on most pages of the company's
    statements of that form. ``difference`` is the largest over the page's
    columns, in the page's own unit of amounts; lines that a page lacks count
    as zero. ``adds_up`` allows for rounding.
    """
    unit = F.when(F.col("scale") == "millions", 1000.0).otherwise(1.0)
    # One statement page is a short list of cells.
    pages = statements.groupBy(*PAGE).agg(
        F.collect_list(F.struct("row_pos", "col_pos", F.col("value").cast("double").alias("value"), unit.alias("unit"))).alias("cells"),
        F.map_from_entries(F.collect_set(F.struct("row_pos", "concept"))).alias("names"))
    find = F.arrow_udf(_totals_of_pages, "array<struct<total: int, line: int, sign: int>>")
    parts = pages.select(*PAGE, "names", F.explode(find("cells")).alias("part")).groupBy(
        *PAGE, F.element_at("names", F.col("part.total")).alias("total")).agg(F.sort_array(F.collect_set(F.struct(
            F.element_at("names", F.col("part.line")).alias("concept"), F.col("part.sign").alias("sign")))).alias("lines"))
    usual = parts.groupBy(*SERIES, "total", "lines").agg(F.count(F.lit(1)).alias("pages")).groupBy(*SERIES, "total").agg(
        F.max(F.struct("pages", "lines")).alias("most")).select(*SERIES, "total", "most.lines", "most.pages")
    amounts = statements.filter(F.col("value").isNotNull()).groupBy(*PAGE, "col_pos", "concept").agg(
        F.sum("value").alias("value"), F.max(unit).alias("unit"))
    totals = amounts.withColumnRenamed("concept", "total").join(usual, [*SERIES, "total"])
    wanted = totals.select(*PAGE, "col_pos", "total", F.explode("lines").alias("part")).select(
        *PAGE, "col_pos", "total", F.col("part.concept").alias("concept"), "part.sign")
    sums = wanted.join(amounts.drop("unit"), [*PAGE, "col_pos", "concept"]).groupBy(*PAGE, "col_pos", "total").agg(
        F.sum(F.col("value") * F.col("sign")).alias("sum"))
    compared = totals.join(sums, [*PAGE, "col_pos", "total"], "left").withColumn(
        "difference", F.abs(F.col("value") - F.coalesce("sum", F.lit(0))))
    slack = (F.size("lines") + 1) * F.col("unit") / 2
    return compared.groupBy(*PAGE, "total").agg(
        F.first("lines").alias("lines"), F.first("pages").alias("pages"), F.max("difference").alias("difference"),
        F.bool_and(F.col("difference") <= slack).alias("adds_up"))
