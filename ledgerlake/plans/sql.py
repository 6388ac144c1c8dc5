"""DuckDB statements of what some jobs return, kept beside the jobs as ``.sql`` files.

They read the delivered tables as views named after the tables and serve as independent checks.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package."""
    return (HERE / f"{name}.sql").read_text()
