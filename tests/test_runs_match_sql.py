"""Crawl and verification runs checked against plain SQL over extracted pages.

The pages are read once with the extraction operators (checked separately
by round trips); everything after that -- parsing of the texts, card
de-duplication, ID resolution, record assembly, upsert, daily prices and
verification -- is restated in DuckDB SQL (``lotscope/plans/sql/steps``)
and compared with the jobs.
"""

from __future__ import annotations

import duckdb
import pytest

from lotscope.operators import extract
from lotscope.plans import ingest_runs
from lotscope.plans.expected_sql import STEP_SQL
from lotscope.sources.tables import read_table
from tests.helpers import canon_rows, spark_rows

DROP_ID = {"scrape_run_price_history", "verify_run_price_history"}


@pytest.fixture(scope="module")
def extracted(spark, data_dir, tmp_path_factory):
    """Cards and detail fields of each folder's pages, written once for DuckDB."""
    done: dict[str, str] = {}

    def get(folder: str) -> str:
        if folder not in done:
            out = tmp_path_factory.mktemp(f"extracted-{folder}")
            raw = read_table(spark, f"{data_dir}/{folder}", "raw_pages")
            extract.extract_cards(extract.search_pages(raw)).write.parquet(f"{out}/cards.parquet")
            extract.detail_fields(extract.detail_pages(raw)).write.parquet(f"{out}/details.parquet")
            done[folder] = str(out)
        return done[folder]

    return get


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STEP_SQL))
def test_run_step_matches_sql(spark, data_dir, extracted, folder, name):
    root = f"{data_dir}/{folder}"
    extracted = extracted(folder)
    df = getattr(ingest_runs, name)(spark, root)
    columns = [c for c in df.columns if not (name in DROP_ID and c == "id")]
    con = duckdb.connect()
    for table in ("listings", "price_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    for table in ("cards", "details"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{extracted}/{table}.parquet/*.parquet')")
    cur = con.execute(STEP_SQL[name])
    names = [d[0] for d in cur.description]
    expected = canon_rows(tuple(r[names.index(c)] for c in columns) for r in cur.fetchall())
    got = spark_rows(df.select(*columns))
    assert len(got) == len(expected)
    assert got == expected
    if name in DROP_ID:
        ids = [r.id for r in df.select("id").collect()]
        top = read_table(spark, root, "price_history").agg({"id": "max"}).first()[0]
        assert len(set(ids)) == len(ids) and all(i > top for i in ids)
