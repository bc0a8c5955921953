"""DuckDB SQL stating what some jobs return, used to test them.

Each ``sql/NAME.sql`` file computes the result of the job of that name over
the landed tables registered as views under their own names. Files whose
name starts with '_' hold shared sub-queries, spliced in by placeholder.
"""

from __future__ import annotations

import re
from importlib import resources

_PARTS = {"filings": "_filings.sql", "facts": "_facts.sql", "annual": "_annual.sql", "quarterly": "_quarterly.sql",
          "reports": "_reports.sql", "statement_reports": "_statement_reports.sql",
          "dated_facts": "_dated_facts.sql", "frames": "_frames.sql"}


def _text(name: str) -> str:
    return resources.files("ledgerspark.plans").joinpath("sql", name).read_text()


def oracle_sql() -> dict[str, str]:
    """Query name to complete SQL text."""
    parts = {key: _text(file).strip() for key, file in _PARTS.items()}
    out = {}
    for entry in sorted(resources.files("ledgerspark.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        sql = entry.read_text()
        for key, part in parts.items():
            sql = sql.replace("{" + key + "}", part)
        out[entry.name[:-4]] = sql.strip()
    # A query may read the results of others, by their names in braces, and these those of others again.
    for name in out:
        while others := re.findall(r"\{(\w*[a-z]\w*)\}", out[name]):
            for other in others:
                out[name] = out[name].replace("{" + other + "}", out[other])
    return out


ORACLE_SQL = oracle_sql()
