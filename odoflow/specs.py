"""Reference queries in DuckDB SQL that specify the expected output of the jobs.

Each spec is a `.sql` file next to its job's code, and the tests validate the job against it.
Within a file, `{{name}}` expands to the query in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists. Random samples, estimates and fitted models have none."""
    return name in _find_spec_files()


def load_spec_sql(name: str) -> str:
    """Load a spec and expand its placeholders. The query references the fleet tables by name."""
    template = _find_spec_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_spec_sql(match[1])})", template
    )
