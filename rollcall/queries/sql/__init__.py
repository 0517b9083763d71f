"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed.

Each file is named after the query or intermediate table it computes. A first line such as
``-- uses: people, party_lines`` declares the other files it depends on.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those for intermediate tables."""
    return {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            statements |= _load_with_dependencies(dependency.strip())
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build a statement with its dependencies as CTEs. Input tables must be registered as views of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
