"""Classifiers, cross-validated grid search, scoring, importances, persistence.

Each candidate model is one ``Pipeline``: the preprocessing stages followed
by a classifier, so preprocessing is fitted inside each cross-validation
fold on that fold's training rows only, and the saved model carries its
preprocessing with it. Folds come from the seeded stratified fold column,
candidates are ranked by the F1 of class 1, and the winner is refitted on
all training rows.

Logistic regression is parameterised like the common ``C`` form
(C * weighted log loss + penalty). MLlib minimises weighted mean loss +
regParam * penalty, so ``regParam = 1 / (C * sum of weights)``, which
depends on the rows of each fit; ``CostLogisticRegression`` converts it
inside ``_fit``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import logistic
from .preprocess import FEATURES_COL, feature_names, preprocessor

LABEL = "label"
WEIGHT = "weight"
LOGISTIC_C = [0.01, 0.1, 1.0, 10.0, 100.0]
LOGISTIC_PENALTY = ["l1", "l2"]
BOOSTED_GRID = {
    "learning_rate": [0.01, 0.1, 0.2],
    "max_depth": [3, 5, 7],
    "n_estimators": [50, 100, 200],
    "subsample": [0.8, 1.0],
}


class CostLogisticRegression(Estimator):
    """Weighted logistic regression with an inverse-strength ``C`` and l1/l2 penalty."""

    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)
    penalty = Param(Params._dummy(), "penalty", "l1 or l2", TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "iteration limit", TypeConverters.toInt)

    @keyword_only
    def __init__(self, C: float = 1.0, penalty: str = "l2", maxIter: int = 1000):
        super().__init__()
        self._setDefault(C=1.0, penalty="l2", maxIter=1000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        c, pen = self.getOrDefault(self.C), self.getOrDefault(self.penalty)
        if pen not in ("l1", "l2"):
            raise ValueError(f"penalty must be l1 or l2, not {pen}")
        wsum = df.agg(F.sum(WEIGHT)).collect()[0][0] or 1.0
        lr = LogisticRegression(
            featuresCol=FEATURES_COL, labelCol=LABEL, weightCol=WEIGHT,
            regParam=1.0 / (c * wsum), elasticNetParam=1.0 if pen == "l1" else 0.0,
            standardization=False, maxIter=self.getOrDefault(self.maxIter), tol=1e-4,
        )
        return lr.fit(df)


def logistic_pipeline(C: float = 1.0, penalty: str = "l2", max_iter: int = 1000) -> tuple[Pipeline, CostLogisticRegression]:
    clf = CostLogisticRegression(C=C, penalty=penalty, maxIter=max_iter)
    return Pipeline(stages=[*preprocessor().getStages(), clf]), clf


def boosted_pipeline(learning_rate: float = 0.1, max_depth: int = 3, n_estimators: int = 100,
                     subsample: float = 1.0, seed: int = 42) -> tuple[Pipeline, GBTClassifier]:
    clf = GBTClassifier(
        featuresCol=FEATURES_COL, labelCol=LABEL, weightCol=WEIGHT, lossType="logistic",
        stepSize=learning_rate, maxDepth=max_depth, maxIter=n_estimators, subsamplingRate=subsample,
        maxBins=256, seed=seed,
    )
    return Pipeline(stages=[*preprocessor().getStages(), clf]), clf


def with_training_columns(rows: DataFrame, label: str, weight_expr) -> DataFrame:
    """Adds the double ``label`` and row ``weight`` columns the classifiers read."""
    return rows.withColumn(LABEL, F.col(label).cast("double")).withColumn(WEIGHT, weight_expr)


@dataclass
class SearchResult:
    """Outcome of a grid search: the refitted winner and mean validation F1 per candidate."""

    bestModel: PipelineModel
    avgMetrics: list[float]


def grid_search(pipeline: Pipeline, grid: list[dict], train: DataFrame, fold_col: str = "fold", folds: int = 5):
    """Cross-validate every candidate of a logistic pipeline on the given folds; refit the best on all rows.

    The preprocessing stages take no candidate parameter, so each fold's
    preprocessing is fitted once, on that fold's training rows only, and all
    candidates and folds are fitted together (``logistic.cross_validate``).

    Returns (result with ``bestModel``, mean F1 per candidate in grid order).
    """
    *stages, clf = pipeline.getStages()
    settings = [(values[clf.C], values[clf.penalty]) for values in ({**clf.extractParamMap(), **m} for m in grid)]
    means = logistic.cross_validate(Pipeline(stages=stages), train, settings, fold_col, folds)
    best = best_flags(means).index(True)
    return SearchResult(pipeline.fit(train, grid[best]), means), means


def logistic_grid(clf: CostLogisticRegression, cs: Sequence[float] = LOGISTIC_C,
                  penalties: Sequence[str] = LOGISTIC_PENALTY) -> tuple[list[dict], list[tuple]]:
    maps, keys = [], []
    for c, p in itertools.product(cs, penalties):
        maps.append({clf.C: float(c), clf.penalty: p})
        keys.append((float(c), p))
    return maps, keys


def best_flags(scores: list[float]) -> list[bool]:
    """True on the highest score only, the first in grid order on a tie."""
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    return [i == best for i in range(len(scores))]


def score(model: PipelineModel, rows: DataFrame, key: str = "CustomerId", label: str = "is_high_risk") -> DataFrame:
    """CustomerId, label, probability of class 1, prediction (1 when probability > 0.5)."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(
        key,
        F.col(label).cast("int").alias("label"),
        p.alias("probability"),
        (p > 0.5).cast("int").alias("prediction"),
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature name, normalised importance) of a fitted boosted-tree pipeline."""
    names = feature_names(model)
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum())
    return [(n, float(v) / total if total > 0 else 0.0) for n, v in zip(names, imp, strict=True)]
