"""Reference SQL for the queries whose result plain SQL can state.

Each ``NAME.sql`` file beside this module is an independent DuckDB
formulation of query ``NAME`` over the raw feed tables, registered as views
under their table names.  A file may embed another query's SQL as
``{other_name}``; ``reference_sql`` expands those recursively.  Tests run
both engines and compare the rows.
"""

from __future__ import annotations

import functools
import os
import re

_DIR = os.path.dirname(__file__)
_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


@functools.lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The DuckDB SQL of query ``name`` with embedded queries expanded."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return _PLACEHOLDER.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text).strip().rstrip(";")
