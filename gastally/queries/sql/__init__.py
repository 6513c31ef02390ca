"""Reference SQL implementations of some of the queries, in the DuckDB dialect.

The library never runs these statements. They are independent, declarative definitions that the tests
validate the Spark queries against. A file may include other files as CTEs by listing them in a ``-- uses:`` line.
The SQL does not parse XML, so a file may also read other queries' results as views, listed in a ``-- given:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build the self-contained SQL for the query ``name``, which reads views named after the input tables."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{build_statement(cte_name)})"
        for cte_name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def get_query_dependencies(name: str) -> set[str]:
    """Return the names of the queries whose results ``build_statement(name)`` reads as views."""
    given_lines = re.findall(r"^-- given: (.+)$", build_statement(name), re.MULTILINE)
    return {query for line in given_lines for query in line.split(", ")}
