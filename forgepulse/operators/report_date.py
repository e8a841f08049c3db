"""The report date of a trailing-window query."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.columns import to_utc


def resolve_as_of(df: DataFrame, ts_col: str, as_of: datetime | date | str | None) -> datetime:
    """``as_of`` as a naive UTC datetime.

    When no date is given, the report is taken as of the UTC midnight that
    follows the newest ``ts_col`` value of ``df``: "the latest day of landed
    data". Callers pass a raw table (the hook queue for activity reports), so
    this costs one scan of a single column.
    """
    if as_of is not None:
        return to_utc(as_of)
    newest = df.agg(F.date_format(F.max(ts_col), "yyyy-MM-dd").alias("d")).first()["d"]
    if newest is None:
        return datetime(1970, 1, 1)
    day = datetime.fromisoformat(newest)
    return day + timedelta(days=1)
