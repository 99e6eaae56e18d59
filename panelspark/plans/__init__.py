"""End-to-end jobs over a folder of study tables.

Every job is a function ``job(spark, data_dir) -> DataFrame``: it reads the
study tables in ``data_dir`` and returns its result lazily where it can; jobs
that must write tables (audits, manifests, scored panels, leaderboards) write
them below the shared work folder (``sources.work_path``) and return the
table read back.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB statements that state what the exactly-defined jobs return.

    Keyed by job name; each reads the study tables as views of the same
    names. Jobs whose result depends on a random draw or a model fit have
    none. ``{latest_sheet}`` in a file stands for the clause that keeps one
    current sheet per participant-day, which many statements share.
    """
    latest_sheet = (_SQL_DIR / "shared" / "latest_sheet.sql").read_text()
    return {p.stem: p.read_text().replace("{latest_sheet}", latest_sheet) for p in sorted(_SQL_DIR.glob("*.sql"))}
