"""Reference DuckDB SQL for the queries, written against views named after the input tables.

The statements are written to be easy to review. A `$name` placeholder expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: load_sql(match[1]), template)
