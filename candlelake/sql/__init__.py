"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` computes the result of the job of the same name directly from
the input tables, registered as views under their table names. Tests run both
and compare, so the Spark plan and an independent formulation check each other.
"""

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
