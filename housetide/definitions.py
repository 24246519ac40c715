"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per relation. They prioritize
simplicity over scalability, and the tests validate the Spark results against them.

A definition may select from the input tables and from other definitions. A comment of the form
``-- with a = b`` substitutes definition ``b`` for ``a`` throughout the query.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) = (\w+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Some, such as estimates and models, cannot."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a relation, over views named after the input tables."""
    sql_by_name = _files()
    substitutions = dict(_SUBSTITUTION_PATTERN.findall(sql_by_name[name]))
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = sql_by_name[substitutions.get(relation, relation)]
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
