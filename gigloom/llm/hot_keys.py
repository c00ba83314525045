"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 10_000


def join_heavy_apart(left: DataFrame, right: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Inner join with ``right``, which holds each key once and in ``weight`` how often it occurs.

    The weights of all keys add up to ``total`` at most, so no more than HEAVY_KEYS
    keys can exceed the HEAVY_KEYS-th part of it.  These are broadcast, and their rows
    of ``left`` stay where they are; only the others are shuffled, none of them to a
    task that one key fills.  ``left`` is read twice: pass a written table.
    """
    is_heavy = F.col(weight).cast("double") * HEAVY_KEYS > F.lit(float(total))
    heavy, light = F.broadcast(right.where(is_heavy)), right.where(~is_heavy)
    others = left.join(heavy.select(*keys), keys, "left_anti")
    return left.join(heavy, keys).unionByName(others.join(light, keys))
