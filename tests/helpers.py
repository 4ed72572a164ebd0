"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt


def norm(v):
    """A hashable, order-insensitive form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(seq) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in seq]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(df, con, sql: str) -> tuple[bool, list, list]:
    got = rows(df.collect())
    exp = rows(con.execute(sql).fetchall())
    return got == exp, got, exp
