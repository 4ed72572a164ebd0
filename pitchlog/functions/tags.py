"""Column expressions over event tags and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tag(tag_id: int, tags: str | Column = "tags") -> Column:
    """True when some element of ``tags`` has this id; False for null or empty tags."""
    arr = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.exists(arr, lambda t: t["id"] == F.lit(tag_id)), F.lit(False))


def has_tag_id(tag_id: int, tag_ids: str | Column = "tag_ids") -> Column:
    """As :func:`has_tag` for a flat array of tag ids."""
    arr = F.col(tag_ids) if isinstance(tag_ids, str) else tag_ids
    return F.coalesce(F.array_contains(arr, F.lit(tag_id)), F.lit(False))


def is_code(column: str, code: int) -> Column:
    """Equality with a code that is False, never null, when the column is null."""
    return F.coalesce(F.col(column) == F.lit(code), F.lit(False))


def all_tags(tag_ids, tags: str = "tags") -> Column:
    """True when the event carries every tag in ``tag_ids`` (True for an empty set)."""
    cond = F.lit(True)
    for t in tag_ids:
        cond = cond & has_tag(t, tags)
    return cond


def no_tags(tag_ids, tags: str = "tags") -> Column:
    """True when the event carries none of the tags in ``tag_ids``."""
    cond = F.lit(True)
    for t in tag_ids:
        cond = cond & ~has_tag(t, tags)
    return cond
