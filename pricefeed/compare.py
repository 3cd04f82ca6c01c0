"""Order-insensitive comparison of a Spark result with rows computed elsewhere.

Used to check queries against their reference SQL: both sides become pandas
frames with the same columns, values are normalised (timestamps and dates to
ISO text, arrays to tuples) and compared as multisets, doubles within a
relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

FEED_TABLES = ("year_readings", "day_feed", "archives", "daily_prices", "run_ledger", "station_sites", "landed_files")


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    """Run SQL with the feed tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df[columns].itertuples(index=False, name=None))


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> str | None:
    """None when both frames hold the same rows (any order), else a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    cols = list(actual.columns)
    a, e = rows_of(actual, cols, digits), rows_of(expected, cols, digits)
    extra, missing = _without_close(a - e, e - a, 10.0 ** (1 - digits))
    if not extra and not missing:
        return None
    return (
        f"{len(actual)} vs {len(expected)} rows; {len(extra)} unexpected, {len(missing)} missing; "
        f"e.g. unexpected {extra[:2]} missing {missing[:2]}"
    )


def _without_close(extra: Counter, missing: Counter, tolerance: float) -> tuple[list, list]:
    """The rows left once those are paired that differ only in doubles, and in these by no more than the tolerance."""

    def split(row: tuple) -> tuple[tuple, tuple]:
        numbers = [isinstance(v, (int, float)) and not isinstance(v, bool) for v in row]
        return tuple(None if n else v for n, v in zip(numbers, row)), tuple(v for n, v in zip(numbers, row) if n)

    candidates: dict[tuple, list[tuple]] = {}
    for row in missing.elements():
        candidates.setdefault(split(row)[0], []).append(row)
    unpaired = []
    for row in extra.elements():
        key, numbers = split(row)
        others = candidates.get(key, [])
        for other in others:
            if all(x == y or float in (type(x), type(y)) and math.isclose(x, y, rel_tol=tolerance) for x, y in zip(numbers, split(other)[1])):
                others.remove(other)
                break
        else:
            unpaired.append(row)
    return unpaired, [row for rows in candidates.values() for row in rows]
