"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes a job's result straight from the raw
archive tables, registered as views under their own names.  The tests run it
in DuckDB and compare it with the Spark job.  ``{other_job}`` in a file stands
for the result of that job's file.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("rhythmwin.plans") / "sql"
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    expand = lambda sql: re.sub(r"\{([a-z]\w*)\}", lambda m: f"({expand(out[m[1]])})", sql)
    return {name: expand(sql) for name, sql in out.items()}
