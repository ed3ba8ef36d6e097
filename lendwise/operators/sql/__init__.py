"""Reference SQL for queries whose result plain SQL can state.

Each `<query>.sql` file beside this module states, in standard SQL over the
tables as named views, what the query of the same name returns with its
standard parameters.  The tests run it in DuckDB and compare the rows with
the Spark job's, so the SQL is an independent statement of the rules, not the
way the job computes them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
