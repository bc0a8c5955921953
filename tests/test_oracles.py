"""Each job with DuckDB SQL returns exactly the rows the SQL computes over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import duckdb_rows, spark_rows
from ledgerspark.plans import jobs
from ledgerspark.plans.oracles import oracle_sql

ORACLES = oracle_sql()
FOLDERS = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    for path in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    where = data_root / folder
    names, expected = duckdb_rows(duck(where), ORACLES[name])
    got = spark_rows(getattr(jobs, name)(spark, str(where)), names)
    assert len(got) == len(expected)
    assert got == expected
