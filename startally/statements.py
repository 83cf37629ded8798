"""Reference implementations of the queries in plain DuckDB SQL over the stored tables.

Each statement is named after its query and stored in the ``sql`` directory next to it. The statements
favor readability over speed; the tests compare query results against them.
"""

from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions to make a SQL statement self-contained."""
    definitions = (
        files("startally").joinpath("definitions.sql").read_text(encoding="utf-8")
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def sql_statements() -> dict[str, str]:
    """Return the self-contained reference SQL for each query that has it, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): prepend_shared_definitions(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in sorted(
            files(f"startally.{package}").joinpath("sql").iterdir(), key=str
        )
    }
