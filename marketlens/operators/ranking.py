"""Ranking operators: n-th highest value, top-k per group, group maxima.

They avoid the two plans that do not scale: a window with no partition
(which moves the whole input into one task) and a window over a group that
may hold a third of all rows. Global rankings work on the few distinct
values or on a top-n that each partition trims first; per-group rankings
filter on the rank so Spark limits each group before the shuffle
(``WindowGroupLimit``), or count strictly larger values by aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nth_highest_value(df: DataFrame, col: str, n: int) -> DataFrame:
    """One-row DataFrame with the n-th highest distinct value of ``col``.

    Empty when there are fewer than n distinct values. Distinct values are
    found with a partial aggregation, so only they reach the final top-n.
    """
    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return levels.orderBy(F.col(col).desc()).offset(n - 1).limit(1)


def top_n_ranked(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with their position 1..n as an int.

    ``order`` must be a total order (break ties explicitly). Each partition
    keeps its own n best rows before they meet, so only n rows per
    partition move; numbering the final n rows needs no further shuffle of
    the input.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Column, k: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked within each group by ``order``, keeping rank <= k, ties kept.

    Rank is one plus the number of rows of the group strictly ahead. The
    filter on the rank lets Spark trim every group to its best rows on each
    map partition before the shuffle, so a huge group sends only a few rows.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = df.withColumn(name, F.rank().over(w).cast("int"))
    return ranked.filter(F.col(name) <= k)


def ranks_by_counting(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """rank and dense_rank of every row by ``value`` descending within ``keys``.

    Instead of sorting each group's rows (one task per group, which a group
    holding a third of the data cannot afford), rows are counted per
    distinct (group, value); the window then runs over distinct values only,
    and the ranks are joined back on (group, value). Rows with NULL value
    are dropped.
    """
    rows = df.filter(F.col(value).isNotNull())
    levels = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    ahead = F.coalesce(
        F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranked = levels.select(
        *keys,
        value,
        (ahead + 1).cast("int").alias("rank"),
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
    )
    return null_safe_join(rows, ranked, [*keys, value])


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join where NULL keys match each other (a NULL group is a group)."""
    cond = None
    renamed = right.select(*(F.col(c).alias(f"_r_{c}") for c in right.columns))
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    extra = [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in cols]
    return joined.select(*(left[f"`{c}`"] for c in left.columns), *extra)


def group_max_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest non-NULL value of their group.

    The maximum is a partial aggregation per group, then joined back on
    (group, value) with NULL groups matching, so no group is sorted.
    """
    best = df.groupBy(*keys).agg(F.max(value).alias(value)).filter(F.col(value).isNotNull())
    return null_safe_join(df, best, [*keys, value])
