"""DuckDB SQL equivalents of the queries. Assumes a UTC session and a view per dataset table."""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql`, recursively inlining each `${other}` file reference as a subquery."""
    template = (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
