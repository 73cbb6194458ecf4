"""Reference SQL for the queries whose result can be stated exactly.

Each ``<query>.sql`` file beside the operator code is a DuckDB query over the
input tables, registered as views under their table names.  They document
what a job returns in plain SQL and serve as independent checks of the
Spark implementations.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("ledgerline.operators", "ledgerline.plans", "ledgerline.sources", "ledgerline.streaming")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
