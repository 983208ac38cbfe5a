"""The feature job: transactions -> one capped, labelled feature row per customer -> storage."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import FeatureStats, customer_features
from ..sources.feature_store import read_features, write_features
from ..sources.transactions import read_transactions

log = logging.getLogger(__name__)


@dataclass
class FeatureJobResult:
    features: DataFrame
    stats: FeatureStats
    high_risk: int
    customers: int
    share: float | None


def build_features_from(txn: DataFrame, out_path: str, snapshot: dt.datetime | str | None = None,
                        risk_percentile: float = 0.25) -> FeatureJobResult:
    """Roll ``txn`` up to feature rows, write them to ``out_path`` (replacing), read back."""
    spark = txn.sparkSession
    features, stats = customer_features(txn, snapshot, risk_percentile)
    write_features(features, out_path)
    stored = read_features(spark, out_path)
    row = stored.selectExpr("coalesce(sum(is_high_risk), 0) AS h", "count(*) AS n").collect()[0]
    share = row["h"] / row["n"] if row["n"] else None
    log.info("feature table %s: %d customers, %d high risk (share %s)", out_path, row["n"], row["h"], share)
    return FeatureJobResult(stored, stats, int(row["h"]), int(row["n"]), share)


def run_feature_job(spark: SparkSession, txn_path: str, out_path: str,
                    snapshot: dt.datetime | str | None = None, risk_percentile: float = 0.25) -> FeatureJobResult:
    """Read landed transactions at ``txn_path`` and write the feature table to ``out_path``."""
    return build_features_from(read_transactions(spark, txn_path), out_path, snapshot, risk_percentile)
