"""Column expressions shared by the jobs, plus the HTML cell parser."""

from ledgerspark.functions.expressions import (
    AMOUNT,
    cik_string, undashed, parse_iso_date, statement_date, concept_from_onclick,
    digits_and_dots, dot_count, plain_decimal, csv_field, after_first_underscore,
    literal_split_token,
)

__all__ = [
    "AMOUNT",
    "cik_string", "undashed", "parse_iso_date", "statement_date", "concept_from_onclick",
    "digits_and_dots", "dot_count", "plain_decimal", "csv_field", "after_first_underscore",
    "literal_split_token",
]
