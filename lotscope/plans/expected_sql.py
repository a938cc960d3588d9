"""SQL statements of what the queries return.

Each ``sql/<query>.sql`` file states, in plain SQL over the base tables, the
result of the query of the same name.  They are independent restatements of
the rules (no Spark), used by the test suite to check the Spark plans on
real and deliberately dirty tables.

``sql/steps/<query>.sql`` states the crawl and verification steps over the
already extracted ``cards`` and ``details`` tables (page reading itself is
checked by round trips), sharing ``sql/steps/_ctes.sql`` (``{{steps}}``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


STEPS_DIR = SQL_DIR / "steps"


def load_step_sql(name: str) -> str:
    text = (STEPS_DIR / f"{name}.sql").read_text()
    if "{{steps}}" in text:
        text = text.replace("{{steps}}", (STEPS_DIR / "_ctes.sql").read_text())
    return text


EXPECTED_SQL: dict[str, str] = {
    path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))
}

STEP_SQL: dict[str, str] = {
    path.stem: load_step_sql(path.stem)
    for path in sorted(STEPS_DIR.glob("*.sql"))
    if not path.stem.startswith("_")
}
