"""Scalar column rules shared by the jobs.

All helpers return ``Column`` expressions built from Spark built-ins; none is
a Python UDF.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Trim and lower-case: emails, logins, org and tenant names."""
    return F.lower(F.trim(col(c)))


def blank_null(c: ColumnOrName) -> Column:
    """Null for null, empty or all-blank text; the value unchanged otherwise."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def norm_or_null(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text, or null when blank."""
    n = norm(c)
    return F.when(n != "", n)


def trim_or_null(c: ColumnOrName) -> Column:
    t = F.trim(col(c))
    return F.when(t != "", t)


def parse_ts(c: ColumnOrName) -> Column:
    """ISO-8601 text with an offset (``Z``, ``-0400``, ``+0530``) to a UTC timestamp; null if unparseable."""
    return col(c).try_cast("timestamp")


def clip_text(c: ColumnOrName, max_len: int, cut_to: int, empty: str | None) -> Column:
    """Replace null or empty text by ``empty`` and cut text longer than ``max_len`` code points to ``cut_to``."""
    c = col(c)
    return (F.when(c.isNull() | (c == ""), F.lit(empty))
            .when(F.char_length(c) > max_len, F.substring(c, 1, cut_to))
            .otherwise(c))


def pr_body(c: ColumnOrName) -> Column:
    """Pull-request body as stored: empty becomes one space; over 1999 code points is cut to 1998."""
    return clip_text(c, 1999, 1998, " ")


def log_message(c: ColumnOrName) -> Column:
    """Status-log message: empty becomes ''; 2000 code points or more is cut to 1998."""
    return clip_text(c, 1999, 1998, "")


def last_path_segment(url: ColumnOrName) -> Column:
    """Last non-empty ``/`` segment of a URL's path, ignoring a query string; null when none."""
    path = F.regexp_replace(col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*|[?#].*$", "")
    seg = F.regexp_extract(path, r"([^/]+)/*$", 1)
    return F.when(seg != "", seg)


def email_domain(email: ColumnOrName) -> Column:
    """Text after the last ``@``, trimmed and lower-cased."""
    return norm(F.substring_index(col(email), "@", -1))


def fold_domain(domain: Column, folds: dict[str, str]) -> Column:
    """Map former domains onto the tenant that absorbed them."""
    out = domain
    for old, new in folds.items():
        out = F.when(domain == F.lit(old), F.lit(new)).otherwise(out)
    return out


def split_people(text: ColumnOrName) -> Column:
    """Comma-separated people list to an array: trimmed, lower-cased, blanks and repeats dropped, first order kept."""
    parts = F.transform(F.split(F.coalesce(col(text), F.lit("")), ","), lambda x: F.lower(F.trim(x)))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


# Characters kept by the legacy issue-text cleaner: ASCII letters, digits, space and $@#!&*"':,/_.\[]{}-
KEPT_TEXT_CHARACTERS = r"""A-Za-z0-9 $@#!&*"':,/_.\\\[\]{}\-"""


def sanitize_text(c: ColumnOrName) -> Column:
    """Delete every character outside ``KEPT_TEXT_CHARACTERS`` (applied to text fields, never to whole payloads)."""
    return F.regexp_replace(col(c), f"[^{KEPT_TEXT_CHARACTERS}]", "")


def base64_text(c: ColumnOrName) -> Column:
    """Line-wrapped base64 content to UTF-8 text; null when it does not decode."""
    cleaned = F.regexp_replace(col(c), r"\s", "")
    return F.try_to_binary(cleaned, F.lit("base64")).cast("string")


# Manager ratings of a status report and their labels.
RATING_LABELS = {1: "Needs improvement", 3: "Achieved", 7: "Exceeded"}


def rating_label(c: ColumnOrName) -> Column:
    c = col(c)
    out = F.lit(None).cast("string")
    for code, label in RATING_LABELS.items():
        out = F.when(c == code, F.lit(label)).otherwise(out)
    return out


def day_label(d: ColumnOrName) -> Column:
    """Chart label such as ``May 1 2026``."""
    return F.date_format(col(d), "MMM d yyyy")


def is_string(v: Column) -> Column:
    """True when a variant value is a JSON string."""
    return F.schema_of_variant(v) == "STRING"


def vget(v: Column, path: str, typ: str = "string") -> Column:
    """Typed lookup in a variant; null when absent or of another shape."""
    return F.try_variant_get(v, path, typ)


def window_bounds(as_of: datetime, days: int) -> tuple[datetime, datetime]:
    """Trailing window ``[as_of - days, as_of)`` in UTC."""
    return as_of - timedelta(days=days), as_of


def to_utc(ts: datetime | date | str) -> datetime:
    """Normalise an ``as_of`` argument to a naive UTC datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.strip().replace("Z", "+00:00"))
    elif not isinstance(ts, datetime):
        ts = datetime(ts.year, ts.month, ts.day)
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def ts_lit(ts: datetime | date | str) -> Column:
    """Timestamp literal read in the session zone (UTC), independent of the Python process zone."""
    return F.lit(to_utc(ts).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def in_window(ts: ColumnOrName, as_of: datetime, days: int) -> Column:
    lo, hi = window_bounds(to_utc(as_of), days)
    c = col(ts)
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))
