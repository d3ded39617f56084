"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules computes the job's result from the raw tables
registered as views ``users``, ``sessions``, ``flights``, ``hotels`` and ``perk_catalog``.
The tests compare each job with its SQL.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
