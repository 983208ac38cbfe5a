"""Loans, drift, fraud, features from exports and scoring with a saved model."""

import math
import os

import duckdb
import numpy as np
import pytest

from frames import duck, frame_problems
from riskframe.operators import features, fraud, loans
from riskframe.plans import risk_reports
from riskframe.plans.tables import transactions


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loans_have_the_features_known_at_approval(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = risk_reports.loan_training_set(spark, tables).toPandas()
    assert frame_problems(got, duck(tables).execute(loans.LOAN_TRAINING_SET_SQL).df()) == []


@pytest.fixture
def loan_tables(scratch):
    """Made-up transactions of three customers, one of them busy, and loans, some approved at the instant of a transaction."""
    db = duckdb.connect()
    db.execute("SET TimeZone='UTC'")
    time = "TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_seconds({} * 7919 % 400 * 20000)"
    db.execute(f"""COPY (
        SELECT CASE WHEN i % 11 > 0 THEN 'T' || i END AS transaction_id, i // 9 AS batch_id, 'A' AS account_id, 'S' AS subscription_id,
               CASE WHEN i % 10 = 0 THEN 'C2' WHEN i % 10 = 1 THEN 'C3' ELSE 'C1' END AS customer_id, 'UGX' AS currency_code,
               256 AS country_code, 'V' AS provider_id, 'P' AS product_id, CASE WHEN i % 7 > 0 THEN 'p' || i % 4 END AS product_category,
               'c' || i % 3 AS channel_id, CASE WHEN i % 13 > 0 THEN (i * 37 % 101 - 30)::DOUBLE END AS amount, 5::BIGINT AS value,
               {time.format('i')} AS transaction_start_time, 1 AS pricing_strategy, 0 AS fraud_result
        FROM range(600) t(i)) TO '{scratch}/txn_raw.parquet'""")
    db.execute(f"""COPY (
        SELECT i AS loan_id, 'C' || (1 + i % 4) AS customer_id, {time.format('i')} AS approved_at, {time.format('i')} AS due_at,
               100.0::DOUBLE AS principal, (i % 2)::INTEGER AS defaulted
        FROM range(60) t(i)) TO '{scratch}/loan_outcomes.parquet'""")
    return scratch


@pytest.mark.parametrize("busy", [300, loans.BUSY])
def test_loans_of_busy_customers_have_the_same_features(spark, loan_tables, busy):
    txn, outcomes = transactions(spark, loan_tables), spark.read.parquet(f"{loan_tables}/loan_outcomes.parquet")
    assert loans.busy_customers(txn, busy) == (["C1"] if busy == 300 else [])
    got = loans.loan_training_set(txn, outcomes, busy).toPandas()
    assert frame_problems(got, duck(loan_tables).execute(loans.LOAN_TRAINING_SET_SQL).df()) == []


def test_transactions_are_not_multiplied_for_the_loans(spark, loan_tables):
    outcomes = spark.read.parquet(f"{loan_tables}/loan_outcomes.parquet")
    found = loans.loan_training_set(transactions(spark, loan_tables), outcomes)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_tasks_that_order_transactions_do_not_grow_with_the_table(spark, loan_tables, monkeypatch):
    monkeypatch.setattr(loans, "ROWS_PER_TASK", 50)
    outcomes = spark.read.parquet(f"{loan_tables}/loan_outcomes.parquet")
    found = loans.loan_training_set(transactions(spark, loan_tables), outcomes)
    assert found.rdd.getNumPartitions() == 13
    assert frame_problems(found.toPandas(), duck(loan_tables).execute(loans.LOAN_TRAINING_SET_SQL).df()) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fraud_rates_agree_between_groupings(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = risk_reports.fraud_rate_by_segment(spark, tables).toPandas()
    proxy = got[got["grouping"] == "proxy_label"].reset_index(drop=True)
    assert frame_problems(proxy, duck(tables).execute(fraud.FRAUD_RATE_BY_PROXY_LABEL_SQL).df()) == []
    totals = got.groupby("grouping")[["customers", "transactions", "frauds"]].sum()
    assert (totals.loc["segment"] == totals.loc["proxy_label"]).all()


def test_weight_of_evidence_against_numpy(spark, data_root):
    rows = risk_reports.loan_training_set(spark, os.path.join(data_root, "sf0.001"))
    table = rows.toPandas()
    got = loans.weight_of_evidence(rows).toPandas()
    money = table["Monetary"].round(6)
    edges = np.round(np.quantile(table["Monetary"], np.arange(1, 10) / 10), 6)
    bins = 1 + (edges[None, :] < money.to_numpy()[:, None]).sum(axis=1)
    repaid, defaulted = (table["defaulted"] == 0).sum(), (table["defaulted"] == 1).sum()
    value, own = 0.0, got[got["feature"] == "Monetary"].set_index("bin")
    assert set(own.index) == {str(b) for b in bins}
    for b in set(bins):
        y = table["defaulted"][bins == b]
        woe = math.log(((y == 0).sum() + 0.5) / repaid / (((y == 1).sum() + 0.5) / defaulted))
        value += ((y == 0).sum() / repaid - (y == 1).sum() / defaulted) * woe
        assert own.loc[str(b), "loans"] == len(y)
        assert own.loc[str(b), "woe"] == pytest.approx(woe)
    assert own["information_value"].to_numpy() == pytest.approx(value)
    assert got.groupby("feature")["loans"].sum().eq(len(table)).all()
