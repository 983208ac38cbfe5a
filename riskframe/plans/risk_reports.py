"""Reports that hold features, segments and labels against time and observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift, fraud, loans, migration
from ..session import new_output_dir
from .customer_reports import BACKTEST_SNAPSHOT
from .tables import table_path, transactions


def feature_drift(
    spark: SparkSession, tables_dir: str, baseline: str = BACKTEST_SNAPSHOT, current: str | None = None
) -> DataFrame:
    """How far each model feature moved between two snapshots."""
    return drift.feature_drift(transactions(spark, tables_dir), baseline, current)


def fraud_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud per customer segment and per proxy label."""
    return fraud.fraud_rate_by_segment(transactions(spark, tables_dir))


def loan_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans with known outcomes and their borrowers' features at approval, written and read back."""
    outcomes = spark.read.parquet(table_path(tables_dir, "loan_outcomes"))
    out = new_output_dir(spark, "loan_training_set")
    loans.loan_training_set(transactions(spark, tables_dir), outcomes).write.parquet(out)
    return spark.read.parquet(out)


def weight_of_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which feature values go with repaid loans, and how much each feature tells."""
    return loans.weight_of_evidence(loan_training_set(spark, tables_dir))


def risk_label_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers keep or change their proxy risk label from month to month."""
    return migration.risk_label_migration(transactions(spark, tables_dir))
