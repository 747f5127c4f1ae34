"""Expected-result SQL (DuckDB dialect) for the jobs, one ``sql/<job>.sql`` file per job.

Each statement reads the extract tables as views named after them (``shop_orders`` and so
on) and states what its job returns. Source order is the tables' row order, taken as
``row_number() OVER ()`` over a plain scan. A file starting with ``-- uses: star_cte`` is
appended to the shared common table expressions in ``sql/star_cte.sql``, which number the
sources and form every sales combination. The tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources

SHARED = "star_cte"


def _load() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    texts = {p.name.removesuffix(".sql"): p.read_text()
             for p in folder.iterdir() if p.name.endswith(".sql")}
    shared = texts.pop(SHARED)
    return {name: (shared + "\n" + text if text.startswith(f"-- uses: {SHARED}") else text)
            for name, text in sorted(texts.items())}


ORACLE_SQL: dict[str, str] = _load()
