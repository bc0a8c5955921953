"""Built-in Spark expressions for the text conventions of filing data.

Every function returns a Column, so it stays inside whole-stage codegen.
Source text is parsed with the ``try_`` variants: under ANSI mode a bad
date or number becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(28,6)"


def cik_string(c) -> Column:
    """Company number as a 10-digit zero-padded string; longer numbers are not cut."""
    return F.format_string("%010d", F.col(c) if isinstance(c, str) else c)


def undashed(c) -> Column:
    """Accession number with its dashes removed."""
    return F.translate(F.col(c) if isinstance(c, str) else c, "-", "")


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; empty or malformed text gives null."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def statement_date(c) -> Column:
    """Column-header date of a statement page, e.g. 'Dec. 31, 2023' or 'June 30, 2022'.

    Dots are removed and the month word is cut to three letters ('June' to
    'Jun', 'Sept' to 'Sep'); the result is read as 'MMM d, yyyy' with the
    month case-insensitive. Unreadable text gives null.
    """
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\.", "")
    text = F.regexp_replace(text, r"^([A-Za-z]{3})[A-Za-z]*", "$1")
    return F.try_to_date(text, "MMM d, yyyy")


def concept_from_onclick(c) -> Column:
    """Prefixed concept named in an anchor's onclick: after the last 'defref_', before "',"."""
    tail = F.substring_index(F.col(c) if isinstance(c, str) else c, "defref_", -1)
    return F.substring_index(tail, "',", 1)


def digits_and_dots(c) -> Column:
    """Keep only digits and dots, so '$ (1,234.5)' gives '1234.5' and '12[1]' gives '121'."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9.]", "")


def dot_count(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.length(col) - F.length(F.replace(col, F.lit("."), F.lit("")))


def plain_decimal(c) -> Column:
    """Decimal in plain notation with trailing zeros dropped but one decimal digit kept.

    1234.500000 gives '1234.5', 1234.000000 gives '1234.0'; null stays null.
    """
    text = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(text.isNull(), None).when(
        ~text.contains("."), F.concat(text, F.lit(".0"))
    ).when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def csv_field(c) -> Column:
    """A CSV field: double-quoted, inner quotes doubled, when it holds a comma, quote or line break."""
    col = F.col(c) if isinstance(c, str) else c
    needs = col.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(col)


def after_first_underscore(c) -> Column:
    """Text after the first '_' ('us-gaap_Assets' gives 'Assets'); the whole text when none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.instr(col, "_") > 0, F.substr(col, F.instr(col, "_") + 1)).otherwise(col)


def literal_split_token(c, separator: str, n: int) -> Column:
    """Token ``n`` (zero-based; negative counts from the end) of text split on a literal separator.

    Too few tokens give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    pattern = "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    parts = F.split(col, pattern, -1)
    return F.try_element_at(parts, F.lit(n + 1 if n >= 0 else n))
