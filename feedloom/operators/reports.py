"""Reusable report steps: per-group top-k and shares.

Top-k uses ``row_number`` over a window with a rank filter; Spark plans it
with a group limit applied before and after the shuffle, so each task keeps
only k rows per group instead of shipping whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_column``."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(w))
    return ranked.where(F.col(rank_column) <= k).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def with_share(df: DataFrame, group: Sequence[str], count: str, output: str = "share") -> DataFrame:
    """Add ``output``: ``count`` divided by its sum over ``group``.

    Used on already aggregated rows, so each window partition is small.
    """
    w = Window.partitionBy(*group)
    return df.withColumn(output, F.col(count) / F.sum(count).over(w))


def folded(c: Column) -> Column:
    """Unicode lower case, used to merge letter-case variants."""
    return F.lower(c)
