"""SQL kept beside the jobs as a second, independent statement of their results.

Each ``<name>.sql`` file in this folder is a DuckDB query over the raw tables (registered as views
under their table names). ``{{other}}`` inside a file includes ``other.sql`` as a subquery, so
shared steps such as the ADS-B time rule are written once. Tests run these queries and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    """The query text of ``name``, with includes expanded."""
    text = (HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"({load(m.group(1))})", text)
