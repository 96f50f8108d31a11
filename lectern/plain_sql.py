"""Reference implementations of the jobs in plain DuckDB SQL.

Each query lives in the ``sql`` directory of its job's package and is written for clarity rather
than scale. Tests compare job output against these queries. They read the input tables as views of
the same names and may use the shared CTEs in ``terms.sql``.
"""

from importlib.resources import files


def prepend_common_ctes(query: str) -> str:
    """Build a complete SQL statement by prepending the shared CTEs to ``query``."""
    ctes = (files("lectern") / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"


def build_statements() -> dict[str, str]:
    """Return a complete SQL statement for each deterministic job, keyed by job name."""
    sql_dirs = [package / "sql" for package in files("lectern").iterdir()]
    paths = [
        path for sql_dir in sql_dirs if sql_dir.is_dir() for path in sql_dir.iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): prepend_common_ctes(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(paths, key=lambda path: path.name)
    }
