"""Vectorised YAML reading for CI configs (the only Python UDF in the jobs)."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the UDF so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CI_LISTS_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("install", T.ArrayType(T.StringType())),
    T.StructField("script", T.ArrayType(T.StringType())),
])


def _string_list(value) -> list[str] | None:
    if not isinstance(value, list):
        return None
    return [v for v in value if isinstance(v, str)]


def read_ci_lists(text: str | None) -> dict | None:
    """``install`` and ``script`` of a CI config when they are lists; ``valid`` is false for bad YAML."""
    if text is None:
        return None
    import yaml

    try:
        doc = yaml.safe_load(text)
    except (yaml.YAMLError, ValueError, RecursionError):  # also impossible dates and bottomless nesting
        return {"valid": False, "install": None, "script": None}
    if not isinstance(doc, dict):
        return {"valid": True, "install": None, "script": None}
    return {"valid": True, "install": _string_list(doc.get("install")), "script": _string_list(doc.get("script"))}


@pandas_udf(CI_LISTS_TYPE)
def _ci_lists_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [read_ci_lists(t) if isinstance(t, str) else None for t in texts]
    return pd.DataFrame({
        "valid": [r["valid"] if r else None for r in rows],
        "install": [r["install"] if r else None for r in rows],
        "script": [r["script"] if r else None for r in rows],
    })


def ci_lists(text: Column) -> Column:
    return _ci_lists_udf(text)
