"""Upserts keep earlier rows, logs only grow, and writing one day leaves the others alone."""

import uuid
from datetime import date

import pytest

from forgepulse.sources.warehouse import Warehouse

LOG = "id int, text string, day date"


@pytest.fixture()
def store(spark):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}")


def contents(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_upsert_keeps_rows_of_earlier_inputs(spark, store):
    schema = "org string, repo int, name string"
    assert store.upsert("repos", spark.createDataFrame([("a", 1, "old"), (None, 2, "old")], schema), ["org", "repo"]) == 2
    second = spark.createDataFrame([(None, 2, "new"), ("b", 3, "new")], schema)
    for _ in range(2):
        assert store.upsert("repos", second, ["org", "repo"]) == 3
        assert contents(store.read("repos"), "org", "repo", "name") == sorted(
            [("a", 1, "old"), (None, 2, "new"), ("b", 3, "new")], key=repr)


def test_log_appends_new_keys_once_and_survives_a_lost_catalog(spark, store):
    first = [(1, "x", date(2026, 1, 1)), (2, "y", None), (1, "x", date(2026, 1, 1))]
    both = [*first, (3, "z", date(2026, 1, 1))]
    store.append("log", spark.createDataFrame([], LOG), ["id"], "day")
    for rows, held in ((first, 2), (both, 3), (both, 3)):
        assert store.append("log", spark.createDataFrame(rows, LOG), ["id"], "day").count() == held
    # A table without its catalog entry, as a new session with a catalog in memory finds it.
    spark.sql(f"ALTER TABLE {store.database}.log SET TBLPROPERTIES ('EXTERNAL' = 'TRUE')")
    spark.sql(f"DROP TABLE {store.database}.log")
    assert store.append("log", spark.createDataFrame(both, LOG), ["id"], "day").count() == 3


def test_rows_move_between_days_and_empty_days_vanish(spark, store):
    jan, feb, mar = date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)
    every = spark.createDataFrame([(1, "a", jan), (2, "b", jan), (3, "c", feb), (4, "d", mar)], LOG)
    store.replace_rows("events", every, ["id"], every, "day")
    moved = spark.createDataFrame([(1, "A", feb), (4, "D", feb)], LOG)
    for _ in range(2):
        store.replace_rows("events", moved, ["id"], moved, "day")
        assert contents(store.read("events"), "id", "text", "day") == [
            (1, "A", feb), (2, "b", jan), (3, "c", feb), (4, "D", feb)]
