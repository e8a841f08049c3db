"""Keep-latest and column-patch merges."""

from conftest import rows

from forgepulse.operators.merge import patch_columns, pick_row


def test_pick_row_mixed_directions_and_nulls(spark):
    df = spark.createDataFrame([(1, 5, "b", "x"), (1, 5, "a", "y"), (1, None, "a", "z"), (2, None, "a", "w")],
                               "k int, t int, s string, v string")
    out = rows(pick_row(df, ["k"], [("t", "desc"), ("s", "asc")]), ["k"])
    assert [r["v"] for r in out] == ["y", "w"]
    out = rows(pick_row(df, ["k"], [("t", "desc"), ("s", "desc")]), ["k"])
    assert [r["v"] for r in out] == ["x", "w"]


def test_patch_takes_newest_non_null_per_column(spark):
    df = spark.createDataFrame([(1, 1, "a", None), (1, 3, None, "late"), (1, 2, "b", "mid")],
                               "k int, ver int, x string, y string")
    out = rows(patch_columns(df, ["k"], ["ver"], ["x", "y"]))
    assert out == [{"k": 1, "x": "b", "y": "late"}]
