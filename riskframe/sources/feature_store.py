"""The stored customer feature table: the hand-off from feature building to training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import FEATURE_SCHEMA
from .transactions import check_schema


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table as Parquet, replacing any earlier copy at ``path``."""
    features.select(*[f.name for f in FEATURE_SCHEMA.fields]).write.mode("overwrite").parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored feature table with its declared schema (nulls stay null)."""
    df = spark.read.schema(FEATURE_SCHEMA).parquet(path)
    check_schema(spark.read.parquet(path), FEATURE_SCHEMA, "features")
    return df
