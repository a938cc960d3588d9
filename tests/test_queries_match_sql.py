"""Every query that has a SQL statement of its result matches it.

The statements (``lotscope/plans/sql``) restate the rules in plain SQL and
run on DuckDB over the same Parquet files; the Spark plans must return the
same rows on real-shaped tables and on the deliberately dirty ``odd`` copy.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from lotscope.plans import crawl, ingest_runs, reporting, streams
from lotscope.plans.expected_sql import EXPECTED_SQL
from tests.helpers import canon_rows, spark_rows

MODULES = [reporting, ingest_runs, crawl, streams]


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')"
            )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, "column order differs from the SQL statement"
    return canon_rows(tuple(r) for r in cur.fetchall())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = _query(name)(spark, root)
    got = spark_rows(df)
    expected = _duckdb_rows(root, EXPECTED_SQL[name], df.columns)
    assert len(got) == len(expected)
    assert got == expected
