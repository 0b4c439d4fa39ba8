"""Reference SQL of the jobs, for DuckDB over the three tables registered as views.

Each ``sql/<job>.sql`` states what the job of that name returns, in a
different formulation (list indexing and plain window functions), so tests can
compare the distributed jobs with an independent single-node result.
"""

from __future__ import annotations

import os

_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for name in sorted(os.listdir(_FOLDER)):
        if name.endswith(".sql"):
            with open(os.path.join(_FOLDER, name), encoding="utf-8") as f:
                out[name[: -len(".sql")]] = f.read()
    return out
