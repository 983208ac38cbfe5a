"""Customer-level reports over a tables folder: RFM, amounts, categories, labels.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, labels, rfm
from ..session import new_output_dir
from ..sources.transactions import unusable_row_counts
from . import feature_upsert
from .feature_job import build_features_from
from .tables import manifest, transactions

log = logging.getLogger(__name__)

BACKTEST_SNAPSHOT = "2025-04-01T00:00:00Z"


def read_transactions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row under export names; logs rows unusable for features."""
    txn = transactions(spark, tables_dir)
    counts = unusable_row_counts(txn).collect()[0].asDict()
    log.info("rows unusable for features: %s", counts)
    return txn


def snapshot_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.snapshot_time(transactions(spark, tables_dir))


def elapsed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.elapsed_days_to_snapshot(transactions(spark, tables_dir))


def recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.recency(transactions(spark, tables_dir))


def frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.frequency(transactions(spark, tables_dir))


def monetary_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.monetary(transactions(spark, tables_dir), "gross")


def monetary_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.monetary(transactions(spark, tables_dir), "net")


def rfm_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm(transactions(spark, tables_dir), "gross")


def rfm_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.rfm(transactions(spark, tables_dir), "net")


def rfm_at_snapshot(spark: SparkSession, tables_dir: str, snapshot: str = BACKTEST_SNAPSHOT) -> DataFrame:
    """Gross RFM against a past reference time, for back-testing."""
    return rfm.rfm(transactions(spark, tables_dir), "gross", snapshot)


def preview_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.preview(rfm.rfm(transactions(spark, tables_dir), "net"))


def amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.amount_stats(transactions(spark, tables_dir))


def fill_std_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fill_std_amount(transactions(spark, tables_dir))


def dominant_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.dominant_category(transactions(spark, tables_dir))


def activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.activity_span(transactions(spark, tables_dir))


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rfm_measure_fences(transactions(spark, tables_dir))


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rfm_measure_fences(transactions(spark, tables_dir), approximate=True)


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.cap_outliers(transactions(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.iqr_outliers(transactions(spark, tables_dir))


def label_by_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_by_quantile(transactions(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_balance(labels.label_by_quantile(transactions(spark, tables_dir)))


def high_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.high_risk_customers(transactions(spark, tables_dir))


def approx_monetary_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.approx_monetary_quartile(transactions(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12-column feature table (not stored)."""
    return features.customer_features(transactions(spark, tables_dir))[0]


def join_features_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped amount features joined one-to-one with the labelled gross RFM table.

    Both sides come from one checkpointed customer rollup that is already
    hash-partitioned by customer, so the inner join needs no further shuffle.
    """
    feats = features.customer_features(transactions(spark, tables_dir))[0]
    amount_side = feats.select(*features.FEATURE_COLUMNS[:8])
    rfm_side = feats.select("CustomerId", "Recency", "Frequency", "Monetary", "is_high_risk")
    return amount_side.join(rfm_side, "CustomerId", "inner").select(*features.FEATURE_COLUMNS)


def build_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole feature job: read, roll up, cap, label, write; returns the stored table."""
    out = new_output_dir(spark, "customer_features")
    return build_features_from(transactions(spark, tables_dir), out).features


def store_and_reload_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table twice to one place (the second replaces the first), read back."""
    out = new_output_dir(spark, "customer_features")
    txn = transactions(spark, tables_dir)
    build_features_from(txn, out)
    return build_features_from(txn, out).features.select(F.col("*"))


def upsert_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental feature table: batches merged into stored state in three commits.

    The second call finds every batch applied and returns the stored table
    unchanged, as a restarted or repeated run would.
    """
    state = new_output_dir(spark, "customer_state")
    txn, man = transactions(spark, tables_dir), manifest(spark, tables_dir)
    feature_upsert.upsert_customer_features(txn, man, state, merges=3)
    return feature_upsert.upsert_customer_features(txn, man, state)
