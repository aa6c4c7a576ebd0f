"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``reference_sql/<job>.sql`` file computes a job's result from the raw tables
(``post_feed``, ``pair_lines``, ``corpus_files``) independently of this library: windows
by range joins, JSON by a different parser.  The tests run them and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("eventlens.plans") / "reference_sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(job: str) -> str:
    return (resources.files("eventlens.plans") / "reference_sql" / f"{job}.sql").read_text(encoding="utf-8")
