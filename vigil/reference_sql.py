"""Reference SQL kept beside the jobs as an independent statement of what they
compute. Each ``<job>.sql`` file is DuckDB SQL over the stored tables,
registered as views under their table names; the tests run it and compare
with the Spark job."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for folder in ("plans", "streaming"):
        for f in sorted((_HERE / folder).glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
