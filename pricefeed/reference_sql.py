"""DuckDB SQL stating what each query returns, kept beside the query's code.

Each ``<query>.sql`` file reads the feed tables as views named ``year_readings``,
``day_feed``, ``archives``, ``daily_prices`` and ``run_ledger``, with the same
default parameters as :mod:`pricefeed.batch`.  They serve as independent
checks of the Spark plans.
"""

from __future__ import annotations

from importlib.resources import files

SQL_PACKAGES = ("pricefeed.operators", "pricefeed.plans")


def all_reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has reference SQL."""
    out: dict[str, str] = {}
    for pkg in SQL_PACKAGES:
        folder = files(pkg) / "sql"
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]
