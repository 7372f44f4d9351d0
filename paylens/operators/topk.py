"""Ordering operators: global top-k, top-k within groups, and explicit sort keys.

NULL placement is always stated. A NULL measure ranks first in a descending order (as
an SQL database sorts NULL as the largest value) and a NULL key sorts last in an
ascending tie-break, so results never depend on an engine default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_first(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_first()


def asc_nulls_last(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def measure_order(measure: str, tie_keys: Sequence[str]) -> list[Column]:
    """Largest measure first (NULL first), ties by the keys ascending (NULL last)."""
    return [desc_nulls_first(measure)] + [asc_nulls_last(k) for k in tie_keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first k rows in `order`; ties at the boundary are cut, not extended.

    `orderBy(...).limit(k)` plans as TakeOrderedAndProject: each task keeps its own k
    best rows and only those reach the final merge, so no full sort or shuffle happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first k rows of each group in `order`, optionally numbered 1..k in `rank_col`.

    `row_number() <= k` lets Catalyst insert a WindowGroupLimit before the shuffle, so a
    hot group sends at most k rows per input partition instead of all of its rows.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    if rank_col is None:
        ranked = ranked.drop(name)
    else:
        ranked = ranked.withColumn(name, F.col(name).cast("int"))
    return ranked


def sort_multi_key(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Full sort with mixed directions; each key already carries its NULL placement."""
    return df.orderBy(*keys)
