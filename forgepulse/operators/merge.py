"""Merge patterns that turn a change history into current state.

Both patterns are aggregations (``min_by`` / ``max_by``), not windows, so
Spark combines rows map-side before the shuffle: a key holding a third of all
rows reaches its final task as one partial row per map task instead of as a
third of the data.

Both can also follow the history: with ``step``, a column that cuts it into
portions in order, they give the state of a key after every step that has rows
of it. Rows are merged within each step first, so a key has at most one row
per step when the steps are put together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = Sequence[tuple[str | Column, str]]

_BIG = 9_223_372_036_854_775_807


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ascending_key(df: DataFrame, expr: Column, direction: str) -> Column:
    """An expression whose ascending order (nulls last) equals ``expr`` in ``direction``."""
    if direction == "asc":
        return expr
    dtype = df.select(expr.alias("_k")).schema["_k"].dataType
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        num = -F.unix_micros(expr.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        num = -F.unix_date(expr)
    elif isinstance(dtype, T.BooleanType):
        num = F.when(expr, F.lit(0)).when(~expr, F.lit(1))
    elif isinstance(dtype, T.IntegralType):
        num = -expr.cast("long")
    elif isinstance(dtype, T.FractionalType):
        num = -expr.cast("double")
    else:
        raise TypeError(f"descending order on {dtype} cannot be mixed with ascending keys")
    if isinstance(dtype, T.FractionalType):
        return F.coalesce(num, F.lit(float("inf")))
    return F.coalesce(num.cast("long"), F.lit(_BIG))


def pick_row(df: DataFrame, keys: Sequence[str], order: Order,
             columns: Sequence[str] | None = None, step: str | None = None) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    ``order`` is a list of ``(column, 'asc'|'desc')``; a null ordering value
    sorts lowest (first when ascending, last when descending). With ``step``,
    the ``keys`` must be among the ``columns``.
    """
    columns = list(columns or df.columns)
    directions = {d for _, d in order}
    value = F.struct(*[F.col(c) for c in columns])
    if directions == {"desc"}:
        ordering = F.struct(*[_as_col(c) for c, _ in order])
        pick = F.max_by
    elif directions == {"asc"}:
        ordering = F.struct(*[_as_col(c) for c, _ in order])
        pick = F.min_by
    else:
        ordering = F.struct(*[_ascending_key(df, _as_col(c), d) for c, d in order])
        pick = F.min_by
    if step is None:
        return df.groupBy(*keys).agg(pick(value, ordering).alias("_row")).select("_row.*")
    best = df.groupBy(*keys, step).agg(pick(F.struct(value.alias("row"), ordering.alias("at")), ordering).alias("_best"))
    so_far = Window.partitionBy(*keys).orderBy(step)
    best = best.select(*keys, step, pick("_best.row", "_best.at").over(so_far).alias("_row"))
    return best.select(*[F.col(c if c in keys else f"_row.{c}") for c in columns], step)


def patch_columns(df: DataFrame, keys: Sequence[str], version: Sequence[str | Column],
                  columns: Sequence[str], *extra: Column, step: str | None = None) -> DataFrame:
    """Per key, each column takes its value from the newest version where it is non-null.

    ``extra`` are further named aggregates of the group, taken in the same pass; with ``step``, they must be maxima.
    """
    v = F.struct(*[_as_col(c) for c in version])
    if step is not None:
        parts = df.groupBy(*keys, step).agg(*[F.max_by(
            F.struct(F.col(c).alias("value"), v.alias("at")), F.when(F.col(c).isNotNull(), v)).alias(c)
            for c in columns], *extra)
        so_far = Window.partitionBy(*keys).orderBy(step)
        maxima = [c for c in parts.columns if c not in (*keys, step, *columns)]
        return parts.select(*keys, step, *[F.max_by(f"{c}.value", f"{c}.at").over(so_far).alias(c) for c in columns],
                            *[F.max(c).over(so_far).alias(c) for c in maxima])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), v)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs, *extra)
