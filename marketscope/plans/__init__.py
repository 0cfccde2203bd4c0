"""Runnable jobs, one per analysis question, over a folder of raw tables.

Each job takes ``(spark, raw_dir)`` (reports also take an output folder),
reads the raw tables it needs with their declared schemas and returns the
result as a lazy DataFrame. The DataFrame-level building blocks live next to
the jobs, so a caller with tables already loaded can use them directly.
"""

from pathlib import Path

_SQL_DIRS = (Path(__file__).parent / "sql", Path(__file__).parents[1] / "streaming" / "sql")


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what job ``name`` returns.

    The SQL sits beside each job's module, reads the raw tables as views named
    after them and restates the job's definition independently of the Spark
    plan; the tests compare the two.
    """
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for folder in _SQL_DIRS for p in folder.glob("*.sql"))
