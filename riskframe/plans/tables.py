"""Locations of the landed tables inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.csv_exports import read_lines
from ..sources.manifest import read_manifest
from ..sources.transactions import read_raw, read_transactions


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions under export names, NaN amounts as null."""
    return read_transactions(spark, table_path(tables_dir, "txn_raw"))


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, "txn_raw"))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_manifest(spark, table_path(tables_dir, "batch_manifest"))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "txn_csv_lines"))
