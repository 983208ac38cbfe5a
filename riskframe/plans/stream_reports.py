"""Streaming jobs over a tables folder, each run into a fresh output folder.

A production deployment keeps ``table_dir`` and ``checkpoint_dir`` fixed and
re-runs the job as files land; here every call starts from nothing, so the
result covers the whole landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..streaming import running
from .tables import table_path


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.streaming_category_counts(spark, table_path(tables_dir, "txn_raw"), *_dirs(spark, "category-counts"))


def streaming_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.streaming_amount_stats(spark, table_path(tables_dir, "txn_raw"), *_dirs(spark, "amount-stats"))


def streaming_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running.streaming_rfm(spark, table_path(tables_dir, "txn_raw"), *_dirs(spark, "rfm"))
