"""DuckDB reference queries for each job's expected output under default settings.

Each query lives in the `sql` directory of its job's package and shares no logic with the Spark
code, so tests can compare the two. A `${name}` placeholder expands to the query called `name`.
"""

import re
from pathlib import Path


def expected_sql(name: str) -> str:
    """Load `<package>/sql/<name>.sql`, recursively inlining referenced queries as subqueries."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
