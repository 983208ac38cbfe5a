"""A scorecard: points per feature bin, learned from repaid and defaulted loans.

Each feature value is replaced by the weight of evidence of its bin and a
logistic regression weighs the features. Its log-odds are a sum with one term
per feature, so a customer's score is a constant plus points that can be read
off a table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeutil import elapsed_days
from ..sources.transactions import AMOUNT, CATEGORY, CHANNEL, CUSTOMER, TIME, TXN_ID
from .drift import decile_edges, feature_bins
from .loans import weight_of_evidence
from .preprocess import CATEGORY_FEATURES, NUMERIC_FEATURES

#: The score at ``BASE_ODDS`` repaid loans to one default, and the points by which it rises when those odds double.
BASE_SCORE, BASE_ODDS, DOUBLING = 600, 50, 20
PREDICTORS = NUMERIC_FEATURES + CATEGORY_FEATURES


@dataclass(frozen=True)
class Scorecard:
    """``bins`` has feature, bin, woe, log_odds (of default) and points; both constants belong to every customer."""

    bins: DataFrame
    edges: dict[str, list[float]]
    intercept: float

    @property
    def base_points(self) -> float:
        return BASE_SCORE - DOUBLING * math.log2(BASE_ODDS) - DOUBLING * self.intercept / math.log(2)


def customers_by_now(txn: DataFrame) -> DataFrame:
    """The predictors of each customer over all rows that have a time, uncapped, with Recency up to the latest time.

    Customers without such a row have null AvgAmount, TransactionSpan and
    Recency, 'unknown' categories, and 0 elsewhere.
    """
    latest = txn.agg(F.max(TIME)).first()[0]
    timed = lambda c: F.when(F.col(TIME).isNotNull(), F.col(c))
    a, zero = timed(AMOUNT), F.lit(0.0)
    last = F.max(TIME)
    return txn.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(
        F.coalesce(F.sum(a), zero).alias("TotalAmount"),
        F.avg(a).alias("AvgAmount"),
        F.coalesce(F.stddev_samp(a), zero).alias("StdAmount"),
        F.count(a).alias("TransactionCount"),
        F.coalesce(F.mode(timed(CATEGORY), True), F.lit("unknown")).alias("ProductCategory"),
        F.coalesce(F.mode(timed(CHANNEL), True), F.lit("unknown")).alias("ChannelId"),
        elapsed_days(F.min(TIME), last).alias("TransactionSpan"),
        elapsed_days(last, F.lit(latest).cast("timestamp")).alias("Recency"),
        F.count(timed(TXN_ID)).alias("Frequency"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.sum(F.when(a < 0, -a)), zero).alias("Monetary"),
    )


def _weighed(rows: DataFrame, key: str, bins: DataFrame, edges: dict[str, list[float]], value: str) -> DataFrame:
    """``key``, feature and the bin's ``value`` for each predictor of each row; 0 for a bin without loans."""
    return _binned(rows, key, bins, edges, value).drop("bin")


def _binned(rows: DataFrame, key: str, bins: DataFrame, edges: dict[str, list[float]], value: str) -> DataFrame:
    own = feature_bins(rows, edges, [key])
    known = bins.select(F.col("feature").alias("of"), F.col("bin").alias("in_bin"), value)
    met = own.join(F.broadcast(known), (F.col("feature") == F.col("of")) & F.col("bin").eqNullSafe(F.col("in_bin")), "left")
    return met.select(key, "feature", "bin", F.coalesce(value, F.lit(0.0)).alias(value))


def fit_scorecard(training: DataFrame) -> Scorecard:
    """Learn from loans (loan_id, the predictors, defaulted), which all weigh the same.

    Without both repaid and defaulted loans every bin is worth nothing and all
    customers get the observed share, moved a little towards one half.
    """
    bins, edges = weight_of_evidence(training), decile_edges(training)
    counts = training.agg(F.count_if(F.col("defaulted") == 1).alias("d"), F.count_if(F.col("defaulted") == 0).alias("r")).first()
    weights, intercept = dict.fromkeys(PREDICTORS, 0.0), math.log((counts["d"] + 0.5) / (counts["r"] + 0.5))
    if counts["d"] and counts["r"]:
        wide = _weighed(training, "loan_id", bins, edges, "woe").groupBy("loan_id").pivot("feature", PREDICTORS).agg(F.first("woe"))
        rows = VectorAssembler(inputCols=PREDICTORS, outputCol="evidence").transform(wide.join(training.select("loan_id", "defaulted"), "loan_id"))
        model = LogisticRegression(featuresCol="evidence", labelCol="defaulted", tol=1e-9).fit(rows)
        weights, intercept = dict(zip(PREDICTORS, map(float, model.coefficients))), model.intercept
    weight: Column = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("feature")]
    log_odds = F.coalesce("woe", F.lit(0.0)) * weight
    scored = bins.select("feature", "bin", "woe", log_odds.alias("log_odds"), (log_odds * (-DOUBLING / math.log(2))).alias("points"))
    return Scorecard(scored, edges, intercept)


def apply_scorecard(rows: DataFrame, key: str, card: Scorecard) -> DataFrame:
    """``key``, default_probability and credit_score of each row with the predictors."""
    log_odds = F.sum("log_odds") + F.lit(card.intercept)
    return _weighed(rows, key, card.bins, card.edges, "log_odds").groupBy(key).agg(
        (1 / (1 + F.exp(-log_odds))).alias("default_probability"),
        (BASE_SCORE - DOUBLING * (log_odds / math.log(2) + math.log2(BASE_ODDS))).alias("credit_score"),
    )


def explain_scores(rows: DataFrame, key: str, card: Scorecard) -> DataFrame:
    """Per row and predictor: ``key``, feature, bin, credit_score, points_lost and reason_rank.

    points_lost is what the row falls short of the most points that the
    predictor gives any row. Rank 1 costs most; ties go by feature name.
    """
    points = _binned(rows, key, card.bins, card.edges, "points")
    most = points.groupBy("feature").agg(F.max("points").alias("most"))  # one row per predictor
    lost = points.join(F.broadcast(most), "feature").withColumn("points_lost", F.col("most") - F.col("points"))
    own = Window.partitionBy(key)
    return lost.select(
        key,
        "feature",
        "bin",
        (F.sum("points").over(own) + card.base_points).alias("credit_score"),
        "points_lost",
        F.row_number().over(own.orderBy(F.desc("points_lost"), "feature")).alias("reason_rank"),
    )
