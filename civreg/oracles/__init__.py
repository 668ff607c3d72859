"""Independent DuckDB formulations of queries whose result can be stated in SQL.

Each ``<query>.sql`` file next to this module computes, over the raw tables
registered as views under their own names, what the Spark job of the same name
returns.  Tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (name,))}")
    return _INCLUDE.sub(lambda m: "(\n" + _expand(m.group(1), raw, seen + (name,)) + "\n)", raw[name])


def reference_sql() -> dict[str, str]:
    """Map of query name to its DuckDB SQL text, with ``{{other_query}}`` includes expanded."""
    raw = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            raw[entry.name[:-4]] = entry.read_text()
    return {name: _expand(name, raw) for name in raw}
