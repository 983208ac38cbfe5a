"""Expected loss and regulatory capital of a loan book, by the Basel II formula for other retail exposures."""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The least default probability that the rules allow, and the confidence that capital covers losses with.
LEAST_PROBABILITY, CONFIDENCE = 0.0003, 0.999
LOSS_SHARE = 0.45


def unexpected_default(p: float) -> float:
    """Share of loans that default in the worst of 1,000 years, beyond the expected share ``p``."""
    normal = NormalDist()
    if p >= 1:
        return 0.0
    w = (1 - math.exp(-35 * p)) / (1 - math.exp(-35))
    r = 0.03 * w + 0.16 * (1 - w)
    return normal.cdf((normal.inv_cdf(p) + math.sqrt(r) * normal.inv_cdf(CONFIDENCE)) / math.sqrt(1 - r)) - p


def outstanding(outcomes: DataFrame, at: str | None) -> DataFrame:
    """loan_id, CustomerId, due_at and exposure of each loan approved at or before ``at`` and due later; copies count once."""
    time = F.lit(at).cast("timestamp")
    return outcomes.where((F.col("approved_at") <= time) & (F.col("due_at") > time)).dropDuplicates(["loan_id"]).select(
        "loan_id", F.col("customer_id").alias("CustomerId"), "due_at", F.col("principal").cast("double").alias("exposure")
    )


def loan_capital(book: DataFrame, loss_share: float = LOSS_SHARE) -> DataFrame:
    """``book`` (with exposure, default_probability) plus expected_loss, capital and risk_weighted_assets.

    Probabilities are raised to the least one allowed; a null exposure gives null amounts.
    """

    @F.pandas_udf("double")
    def unexpected(p: pd.Series) -> pd.Series:
        return p.map(unexpected_default)

    lost = F.lit(loss_share) * F.col("exposure")
    return (
        book.withColumn("default_probability", F.greatest("default_probability", F.lit(LEAST_PROBABILITY)))
        .withColumn("expected_loss", F.col("default_probability") * lost)
        .withColumn("capital", unexpected("default_probability") * lost)
        .withColumn("risk_weighted_assets", 12.5 * F.col("capital"))
    )
