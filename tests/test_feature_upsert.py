"""The incremental feature job ends equal to the whole-table feature job,
however batches arrive, repeat or are interrupted."""

import os

import pytest
from pyspark.sql import functions as F

from frames import duck, frame_problems
from riskframe.operators.features import CUSTOMER_FEATURES_SQL
from riskframe.plans import customer_reports, feature_upsert
from riskframe.plans.tables import manifest, transactions


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_equals_whole_job(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = customer_reports.upsert_customer_features(spark, tables).toPandas()
    want = duck(tables).execute(CUSTOMER_FEATURES_SQL).df()
    assert frame_problems(got, want) == []


def test_upsert_resumes_and_ignores_resent_batches(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    txn, man = transactions(spark, tables), manifest(spark, tables)
    order = [r["BatchId"] for r in txn.select("BatchId").distinct().orderBy("BatchId").collect()]
    early = txn.filter(F.col("BatchId").isin(order[: max(1, len(order) // 2)]))
    state = f"{scratch}/state"
    feature_upsert.upsert_customer_features(early, man, state, merges=2)
    # a later merge stopped while it wrote its commit record
    os.makedirs(f"{state}/log/merge-00000003-stopped/_temporary/0")
    # the early batches arrive again alongside the rest; each must apply once
    resent = txn.unionByName(early)
    got = feature_upsert.upsert_customer_features(resent, man, state, merges=2).toPandas()
    want = duck(tables).execute(CUSTOMER_FEATURES_SQL).df()
    assert frame_problems(got, want) == []
    again = feature_upsert.upsert_customer_features(txn, man, state).toPandas()
    assert frame_problems(again, want) == []
