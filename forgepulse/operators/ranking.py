"""Ranking and capped lists.

Ranks are computed after aggregation, so a window partition holds one row per
ranked entity (developer, repository), never raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1, 2, 3... within each group under a total order; no ties, no gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group. The ``rank <= k`` filter lets Spark
    apply a per-partition group limit before the shuffle."""
    ranked = rank_within(df, group, order, name)
    return ranked.filter(F.col(name) <= k)
