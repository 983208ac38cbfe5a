"""Cases on which rounding, clock changes, empty fields and unseen values once went wrong."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions.timeutil import elapsed_days
from riskframe.operators import preprocess, profile


def test_elapsed_days_over_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            elapsed_days(F.timestamp_seconds(F.lit(1762048800)), F.timestamp_seconds(F.lit(1762048800 + 86400))).alias("d")
        )
        assert row.first()["d"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_values_on_bin_edges_open_their_bin(spark):
    table = spark.createDataFrame([(0.0,), (23.0,), (46.0,)], "Recency double")
    counts = {r["bin"]: r["count"] for r in profile.histogram(table, ["Recency"]).collect()}
    assert {b for b, n in counts.items() if n} == {1, 16, 30}


def test_design_matrix_matches_its_names(spark):
    seen = [(1.0, "a", "x"), (3.0, "b", "y"), (None, None, "x"), (8.0, "b", "x")]
    schema = "n double, c string, d string"
    fitted = preprocess.preprocessor(["n"], ["c", "d"]).fit(spark.createDataFrame(seen, schema))
    names = preprocess.feature_names(fitted, ["n"], ["c", "d"])
    assert names == ["n", "c_a", "c_b", "d_x", "d_y"]
    out = fitted.transform(spark.createDataFrame([(3.0, "b", "y"), (None, "new", None)], schema)).collect()
    vectors = [list(r[preprocess.FEATURES_COL].toArray()) for r in out]
    assert vectors[0][1:] == [0, 1, 0, 1] and vectors[1][1:] == [0, 0, 1, 0]
    assert vectors[0][0] == vectors[1][0]  # 3 is the median of 1, 3 and 8
