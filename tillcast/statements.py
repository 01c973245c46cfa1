"""DuckDB SQL equivalents of the jobs, used to cross-check their results on a sample of the data.

Statements are stored one per file in a ``sql`` folder next to the jobs. A ``-- uses: a, b`` line declares a
statement's dependencies on other statements.
"""

import re
from collections.abc import Sequence
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

JOB_PACKAGES = ("plans", "streaming")


def load_sql_statements(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, str]:
    """Load all SQL statements in the given subpackages, keyed by name."""
    folders = [files(__package__).joinpath(package, "sql") for package in packages]
    sql_files = [
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def build_sql_statement(name: str, packages: Sequence[str] = JOB_PACKAGES) -> str:
    """Build a self-contained query for the named statement, with its transitive dependencies as CTEs."""
    statements = load_sql_statements(packages)
    ctes = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(statements[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, statements[cte_name])

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
