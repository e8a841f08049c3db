"""Parse a JSON text column once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_object_text(text: str | Column) -> Column:
    """The trimmed text if it looks like one JSON object, else null; any JSON white space may surround it."""
    bare = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\r\n"))
    return F.when(bare.startswith("{") & bare.endswith("}"), bare)


def _listed(text: str | Column) -> Column:
    """One JSON object as the only element of an array, since the parser stops after the first value."""
    return F.try_parse_json(F.concat(F.lit("["), json_object_text(text), F.lit("]")))


def _only(values: Column) -> Column:
    """The element of a parsed array; null if more follow it."""
    return F.when(F.try_variant_get(values, "$[1]", "variant").isNull(), F.try_variant_get(values, "$[0]", "variant"))


def parse_object(text: str | Column) -> Column:
    """One JSON object as a VARIANT; null for anything else, also for an object with more text behind it."""
    return _only(_listed(text))


def parse_once(df: DataFrame, text: str | Column, name: str = "v", objects_only: bool = False) -> DataFrame:
    """Add ``name``, the text parsed to a VARIANT.

    It is null when the text is not valid JSON or, with ``objects_only``, not one object.

    The value comes out of a one-row generator. Catalyst does not push
    filters below a generator, so a later ``filter`` on fields of the parsed
    value never copies the parse into the predicate: each text is parsed
    exactly once however many fields are read from it.
    """
    def add(rows: DataFrame, value: Column) -> DataFrame:
        return rows.select(*df.columns, F.inline(F.array(F.struct(value.alias(name)))))

    if objects_only:
        # Two steps, as both reads of the array would otherwise parse the text.
        return add(add(df, _listed(text)), _only(F.col(name)))
    return add(df, F.try_parse_json(text))
