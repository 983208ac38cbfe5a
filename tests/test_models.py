"""Grid search and model persistence on the smallest feature table."""

import os

import pytest
from riskframe.plans import model_reports


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return model_reports.feature_rows(spark, os.path.join(data_root, "sf0.001"))


def test_saved_model_scores_identically(spark, data_root):
    got = model_reports.save_load_model(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert len(got) > 0
    assert (got["probability_before"] - got["probability_after"]).abs().max() == 0.0
