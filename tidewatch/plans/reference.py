"""Reference SQL for jobs whose result can be stated as a plain query.

Each ``sql/<job>.sql`` states what the job of the same name returns, as
DuckDB SQL over the input tables registered as views under their table
names.  The test suite runs both and compares them; the Spark jobs
themselves never use these files.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    folder = resources.files("tidewatch.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
