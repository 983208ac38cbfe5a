"""Exploration reports over a tables folder: the numbers behind each chart.

Distribution reports use the exploration definition of RFM (signed net
Monetary). Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile, rfm
from ..session import materialize
from .tables import raw_transactions, transactions


def net_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration RFM table, checkpointed because every chart re-reads it."""
    return materialize(rfm.rfm(transactions(spark, tables_dir), "net"))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(raw_transactions(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(raw_transactions(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.category_counts(raw_transactions(spark, tables_dir))


def histogram_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(net_rfm(spark, tables_dir))


def density_curve_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.density_curve(net_rfm(spark, tables_dir))


def box_summary_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_summary(net_rfm(spark, tables_dir))


def pair_density_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.pair_density(net_rfm(spark, tables_dir))


def correlation_matrix_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(net_rfm(spark, tables_dir))
