"""Add the probability of a trained subword model to a table of texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.samples import key_remainder, labelled_sample
from riskframe.llm.subwords import Features, SubwordScorer, train


def probability(scorer: SubwordScorer, text: str) -> Column:
    """Probability of class 1 for each whole text of a column; texts travel in Arrow batches."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(texts.tolist()))

    return score(F.col(text))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    parts: int,
    held_out: int,
    per_label: int,
    features: Features,
    epochs: int,
    rate: float,
) -> SubwordScorer:
    """Train on at most ``per_label`` texts of each label, none of them in the held-out part."""
    sample = labelled_sample(
        documents, labels.where(key_remainder(F.col("doc_id"), parts) != held_out), per_label
    )
    return train([t for _, t in sample], [int(y) for y, _ in sample], features, epochs=epochs, rate=rate)


def score_documents(documents: DataFrame, scorer: SubwordScorer, parts: int, held_out: int, cut: float) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``documents``."""
    return documents.select(
        "doc_id",
        F.coalesce(key_remainder(F.col("doc_id"), parts) == held_out, F.lit(False)).alias("held_out"),
        probability(scorer, "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= cut).cast("int"))
