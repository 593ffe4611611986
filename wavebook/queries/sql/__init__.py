"""DuckDB SQL equivalents of the queries, run against views named after the input tables."""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its subqueries expanded."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({statement(match[1])})", sql)
