"""Segmentation, its profile and the labels drawn from it, against reference SQL and hand-built rows."""

import os
import tracemalloc

import numpy as np
import pytest

from frames import duck, frame_problems
from riskframe.operators import features, sampling
from riskframe.plans import model_reports


def test_stratified_split_matches_reference_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    want = duck(tables).execute(sampling.split_sql(features.CUSTOMER_FEATURES_SQL)).df()
    got = model_reports.feature_rows(spark, tables).select("CustomerId", "is_high_risk", "split", "fold").toPandas()
    assert frame_problems(got, want) == []


def test_predictors_are_the_feature_table_without_time_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = model_reports.feature_label_split(spark, tables).toPandas()
    want = duck(tables).execute(features.CUSTOMER_FEATURES_SQL).df()[list(got.columns)]
    assert len(got.columns) == 12 and frame_problems(got, want) == []


def customers(spark):
    """Three plain groups; the one that spends least is also the smallest."""
    groups = [(5, 50, 9000.0, 10), (60, 20, 3000.0, 8), (200, 2, 10.0, 4)]
    rows = [(f"{g}-{i}", r + i % 2, f, m + i) for g, (r, f, m, n) in enumerate(groups) for i in range(n)]
    return spark.createDataFrame(rows, "CustomerId string, Recency long, Frequency long, Monetary double")


def test_labels_are_distinct_and_sorted(spark):
    table = spark.createDataFrame([(1,), (0,), (1,)], "is_high_risk int")
    assert [r[0] for r in sampling.distinct_labels(table).collect()] == [0, 1]
