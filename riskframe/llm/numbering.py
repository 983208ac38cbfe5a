"""Rows with a number of their own, for tables whose ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import new_output_dir

ROW = "_row_number"


def numbered(table: DataFrame) -> DataFrame:
    """``table`` with a different ``ROW`` in every row; written once, so that each reading gives the same numbers."""
    path = new_output_dir(table.sparkSession, "numbered-rows")
    table.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return table.sparkSession.read.parquet(path)
