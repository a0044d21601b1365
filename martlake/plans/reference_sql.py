"""Reference SQL kept beside each job: DuckDB statements that state what a query returns.

Each ``sql/<query>.sql`` file under a plan package reads the raw extracts as tables named after
them, with the job's default parameters. The test suite compares every job with its statement.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("martlake.plans.warehouse", "martlake.plans.monitor", "martlake.plans.exams",
            "martlake.plans.web")


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available(package: str) -> list[str]:
    """Names of the queries in ``package`` that have reference SQL."""
    folder = resources.files(package).joinpath("sql")
    if not folder.is_dir():
        return []
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def all_reference_sql() -> dict[str, str]:
    out = {}
    for package in PACKAGES:
        try:
            names = available(package)
        except ModuleNotFoundError:
            continue
        for name in names:
            out[name] = reference_sql(package, name)
    return out
