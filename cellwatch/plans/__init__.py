"""Reports and jobs built from the operators."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The stand-alone SQL statement of report ``name``, used to test it.

    The statements read the tables by their own names and are written in the
    portable subset of SQL that DuckDB runs.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
