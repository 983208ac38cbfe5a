"""Fraud, the one outcome that transactions carry, held against segments and proxy labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import elapsed_days
from ..session import materialize
from ..sources.transactions import AMOUNT, CUSTOMER, TIME, TXN_ID
from .labels import LABEL_BY_QUANTILE_SQL, flag_at_or_below, quantile_threshold
from .rfm import customer_rollup, gross_monetary, snapshot_time, with_snapshot
from .segments import kmeans, standardize


def fraud_rate_by_segment(txn: DataFrame, k: int = 3, risk_percentile: float = 0.25) -> DataFrame:
    """customers, transactions, frauds and fraud_rate per k-means segment and per proxy label.

    Segment 'none' holds customers without any transaction time. Both
    groupings cover all customers, so their totals agree.
    """
    rollup = customer_rollup(txn, {
        "last_time": F.max(TIME),
        "Frequency": F.count(TXN_ID),
        "Monetary": gross_monetary(F.col(AMOUNT)),
        "transactions": F.count(F.lit(1)),
        "frauds": F.count_if(F.col("FraudResult") == 1),
    })
    customers = materialize(
        with_snapshot(rollup, snapshot_time(txn)).withColumn("Recency", elapsed_days(F.col("last_time"), F.col("snapshot")))
    )
    segment = kmeans(materialize(standardize(customers)), k).select(CUSTOMER, "Cluster")
    marked = customers.join(segment, CUSTOMER, "left").select(
        "transactions",
        "frauds",
        F.coalesce(F.col("Cluster").cast("string"), F.lit("none")).alias("segment"),
        flag_at_or_below("Monetary", quantile_threshold(customers, "Monetary", risk_percentile)).cast("string").alias("proxy_label"),
    )
    return (
        marked.unpivot(["transactions", "frauds"], ["segment", "proxy_label"], "grouping", "member")
        .groupBy("grouping", "member")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    )


# Reference SQL (DuckDB) for the rows of the proxy label, which do not depend on a clustering.
FRAUD_RATE_BY_PROXY_LABEL_SQL = f"""
SELECT 'proxy_label' AS grouping, CAST(is_high_risk AS VARCHAR) AS member, count(*) AS customers,
       CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(f) AS BIGINT) AS frauds, sum(f) / sum(n) AS fraud_rate
FROM ({LABEL_BY_QUANTILE_SQL}) l
JOIN (SELECT customer_id, count(*) AS n, count_if(fraud_result = 1) AS f FROM txn_raw GROUP BY customer_id) t
  ON t.customer_id = l.CustomerId
GROUP BY is_high_risk
"""
