"""Scorecards and back-tests on hand-built rows and on the smallest tables."""

import os

import numpy as np
import pytest
from riskframe.operators import capital, loans, scorecard


def test_capital_formula_at_known_points():
    # G(0.5) = 0, so only the systematic part remains: r = 0.03 to seven digits, N(sqrt(0.03 / 0.97) * 3.0902323) = 0.70659
    assert capital.unexpected_default(0.5) == pytest.approx(0.70659 - 0.5, abs=1e-4)
    assert capital.unexpected_default(1.0) == 0 and 0 < capital.unexpected_default(0.0003) < 0.02


def loan_rows(spark, defaulted):
    rows = [(i, f"C{i}", float(i % 4 * 10), 1.0, 0.0, 3, "a" if i % 3 else "b", "x", 5, 5, 3, 7.0, d) for i, d in enumerate(defaulted)]
    return spark.createDataFrame(
        rows,
        "loan_id long, CustomerId string, TotalAmount double, AvgAmount double, StdAmount double, TransactionCount long, ProductCategory string, "
        "ChannelId string, TransactionSpan long, Recency long, Frequency long, Monetary double, defaulted int",
    )


def test_repeated_deciles_are_one_edge(spark):
    got = loans.weight_of_evidence(loan_rows(spark, [0, 1] * 20)).toPandas()
    # values 0, 10, 20, 30; edges 0, 10, 15, 20, 30
    assert sorted(got[got["feature"] == "TotalAmount"]["bin"]) == ["1", "2", "4", "5"]
    assert got[got["feature"] == "Monetary"]["bin"].tolist() == ["1"]


@pytest.mark.parametrize("defaulted,probability", [([0] * 9, 0.5 / 10), ([1] * 9, 9.5 / 10)])
def test_loans_with_one_outcome_give_everyone_the_same_score(spark, defaulted, probability):
    rows = loan_rows(spark, defaulted)
    got = scorecard.apply_scorecard(rows, "loan_id", scorecard.fit_scorecard(rows)).toPandas()
    assert np.allclose(got["default_probability"], probability)
