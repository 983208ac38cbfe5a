"""Training, tuning, scoring and evaluation jobs over a tables folder.

All of them start from the stored feature table (the hand-off written by
the feature job), add the seeded stratified split and folds, and keep the
customer key and label on every row, out of the design matrix.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting, evaluate, models, preprocess, sampling
from ..session import materialize, new_output_dir, right_size
from .feature_job import build_features_from
from .tables import transactions

log = logging.getLogger(__name__)
LABEL = "is_high_risk"
PREDICTORS = preprocess.NUMERIC_FEATURES + preprocess.CATEGORY_FEATURES


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored feature rows with ``split`` and ``fold`` (checkpointed)."""
    out = new_output_dir(spark, "customer_features")
    feats = build_features_from(transactions(spark, tables_dir), out).features
    return materialize(sampling.stratified_split(feats, LABEL, "CustomerId"))


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def fit_input(rows: DataFrame) -> DataFrame:
    """Training rows, cached and partitioned to their size, for iterative fits."""
    return right_size(train_rows(rows))


def feature_label_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_output_dir(spark, "customer_features")
    feats = build_features_from(transactions(spark, tables_dir), out).features
    return feats.select("CustomerId", LABEL, *PREDICTORS)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(spark, tables_dir).select("CustomerId", LABEL, "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_rows(feature_rows(spark, tables_dir)).select("CustomerId", LABEL, "fold")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.class_weights(train_rows(feature_rows(spark, tables_dir)), LABEL)


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.distinct_labels(train_rows(feature_rows(spark, tables_dir)), LABEL)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    cols = preprocess.NUMERIC_FEATURES
    model = preprocess.MedianImputer(inputCols=cols, outputCols=cols).fit(train_rows(rows))
    return model.transform(rows).select("CustomerId", *[F.col(c).cast("double").alias(c) for c in cols])


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    cols = preprocess.CATEGORY_FEATURES
    model = preprocess.ModeImputer(inputCols=cols, outputCols=cols).fit(train_rows(rows))
    return model.transform(rows).select("CustomerId", *cols)


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form: CustomerId, feature (column_value), value 0/1, per training category."""
    rows = feature_rows(spark, tables_dir)
    cols = preprocess.CATEGORY_FEATURES
    idx = [f"{c}__idx" for c in cols]
    vec = [f"{c}__vec" for c in cols]
    pipe = Pipeline(stages=[
        preprocess.ModeImputer(inputCols=cols, outputCols=cols),
        StringIndexer(inputCols=cols, outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
    ]).fit(train_rows(rows))
    labels_array = pipe.stages[1].labelsArray
    encoded = pipe.transform(rows)
    parts = []
    for c, v, labels in zip(cols, vec, labels_array):
        names = F.array(*[F.lit(f"{c}_{x}") for x in labels])
        parts.append(
            encoded.select(
                "CustomerId",
                F.arrays_zip(names.alias("feature"), vector_to_array(v).alias("value")).alias("z"),
            ).select("CustomerId", F.explode("z").alias("e"))
            .select("CustomerId", F.col("e.feature").alias("feature"), F.col("e.value").cast("int").alias("value"))
        )
    return parts[0].unionByName(parts[1])


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CustomerId, features (design matrix row as array), names."""
    rows = feature_rows(spark, tables_dir)
    fitted = preprocess.preprocessor().fit(train_rows(rows))
    names = preprocess.feature_names(fitted)
    return fitted.transform(rows).select(
        "CustomerId",
        vector_to_array(preprocess.FEATURES_COL).alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("names"),
    )


def _prepared(rows: DataFrame, positive_ratio: bool = False) -> DataFrame:
    """Adds label/weight columns from the training rows' class counts."""
    train = train_rows(rows)
    if positive_ratio:
        ratio = sampling.positive_ratio(train, LABEL)
        w = F.when(F.col(LABEL) == 1, F.lit(ratio)).otherwise(F.lit(1.0))
    else:
        w = sampling.balanced_weight_column(train, LABEL)
    return models.with_training_columns(rows, LABEL, w)


def fit_logistic(rows: DataFrame, C: float = 1.0, penalty: str = "l2") -> PipelineModel:
    pipe, _ = models.logistic_pipeline(C, penalty)
    return pipe.fit(fit_input(_prepared(rows)))


def fit_boosted(rows: DataFrame, **params) -> PipelineModel:
    pipe, _ = models.boosted_pipeline(**params)
    return pipe.fit(fit_input(_prepared(rows, positive_ratio=True)))


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every feature row from a class-weighted L2 logistic model (C = 1)."""
    rows = feature_rows(spark, tables_dir)
    return models.score(fit_logistic(rows), rows).join(rows.select("CustomerId", "split"), "CustomerId")


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every feature row from boosted trees with positives up-weighted."""
    rows = feature_rows(spark, tables_dir)
    return models.score(fit_boosted(rows), rows).join(rows.select("CustomerId", "split"), "CustomerId")


def search_logistic(rows: DataFrame, cs=models.LOGISTIC_C, penalties=models.LOGISTIC_PENALTY):
    pipe, clf = models.logistic_pipeline()
    maps, keys = models.logistic_grid(clf, cs, penalties)
    cv_model, scores = models.grid_search(pipe, maps, fit_input(_prepared(rows)))
    return cv_model, keys, scores


def search_boosted(rows: DataFrame, grid: dict = models.BOOSTED_GRID):
    prepared = fit_input(_prepared(rows, positive_ratio=True))
    model, keys, scores = boosting.search(preprocess.preprocessor(), prepared, grid, "CustomerId")
    return models.SearchResult(model, scores), keys, scores


def grid_search_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, keys, scores = search_logistic(feature_rows(spark, tables_dir))
    flags = models.best_flags(scores)
    return spark.createDataFrame(
        [(c, p, s, b) for (c, p), s, b in zip(keys, scores, flags)],
        "C double, penalty string, mean_f1 double, best boolean",
    )


def grid_search_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, keys, scores = search_boosted(feature_rows(spark, tables_dir))
    flags = models.best_flags(scores)
    return spark.createDataFrame(
        [(*k, s, b) for k, s, b in zip(keys, scores, flags)],
        "learning_rate double, max_depth int, n_estimators int, subsample double, mean_f1 double, best boolean",
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    cv_model, _, _ = search_boosted(feature_rows(spark, tables_dir))
    return spark.createDataFrame(models.feature_importance(cv_model.bestModel), "feature string, importance double")


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of the tuned boosted model before saving and after another session has reloaded it."""
    rows = feature_rows(spark, tables_dir)
    model = search_boosted(rows)[0].bestModel
    path = new_output_dir(spark, "model")
    model.write().save(path)
    scores = new_output_dir(spark, "scores")
    models.score(model, rows).select("CustomerId", F.col("probability").alias("probability_before")).write.parquet(scores)
    features = new_output_dir(spark, "feature_rows")
    rows.write.parquet(features)
    later = spark.newSession()
    after = models.score(PipelineModel.load(path), later.read.parquet(features))
    return later.read.parquet(scores).join(after.select("CustomerId", F.col("probability").alias("probability_after")), "CustomerId")


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch scoring with a saved model: load it, score every feature row, write the scores."""
    rows = feature_rows(spark, tables_dir)
    path = new_output_dir(spark, "model")
    fit_logistic(rows).write().overwrite().save(path)
    scored = models.score(PipelineModel.load(path), rows)
    out = new_output_dir(spark, "scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    return models.score(fit_logistic(rows), rows.filter(F.col("split") == "test"))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.binary_metrics(holdout_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.roc_auc(holdout_scores(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.roc_curve(holdout_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.classification_report(holdout_scores(spark, tables_dir))


@dataclass
class ModelResult:
    name: str
    params: dict
    cv_f1: float
    model: PipelineModel
    path: str


def train_and_compare_rows(rows: DataFrame, out_dir: str, boosted_grid: dict = models.BOOSTED_GRID) -> list[ModelResult]:
    """Tune both model families by cross-validated F1, save each refitted winner."""
    results: list[ModelResult] = []
    lr_model, lr_keys, lr_scores = search_logistic(rows)
    i = models.best_flags(lr_scores).index(True)
    results.append(ModelResult("logistic_regression", {"C": lr_keys[i][0], "penalty": lr_keys[i][1]},
                               lr_scores[i], lr_model.bestModel, f"{out_dir}/logistic_regression"))
    gb_model, gb_keys, gb_scores = search_boosted(rows, boosted_grid)
    j = models.best_flags(gb_scores).index(True)
    names = ["learning_rate", "max_depth", "n_estimators", "subsample"]
    results.append(ModelResult("boosted_trees", dict(zip(names, gb_keys[j])), gb_scores[j],
                               gb_model.bestModel, f"{out_dir}/boosted_trees"))
    for r in results:
        r.model.write().overwrite().save(r.path)
    return results


def holdout_report(rows: DataFrame, results: list[ModelResult]) -> DataFrame:
    """One row per model: best parameters, CV F1, and held-out metrics and AUC."""
    spark = rows.sparkSession
    test = rows.filter(F.col("split") == "test")
    out = []
    for r in results:
        scored = materialize(models.score(r.model, test))
        m = evaluate.binary_metrics(scored).collect()[0]
        auc = evaluate.roc_auc(scored).collect()[0]["auc"]
        out.append((r.name, str(r.params), r.cv_f1, m["accuracy"], m["precision"], m["recall"], m["f1"], auc, r.path))
        log.info("%s %s: held-out f1 %.4f auc %s", r.name, r.params, m["f1"], auc)
    return spark.createDataFrame(
        out,
        "model string, best_params string, cv_f1 double, accuracy double, precision double, "
        "recall double, f1 double, roc_auc double, model_path string",
    )


def train_and_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    results = train_and_compare_rows(rows, new_output_dir(spark, "models"))
    return holdout_report(rows, results)


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tuned model: held-out metrics, ROC points and classification report, in long form."""
    rows = feature_rows(spark, tables_dir)
    results = train_and_compare_rows(rows, new_output_dir(spark, "models"))
    test = rows.filter(F.col("split") == "test")
    parts = []
    for r in results:
        scored = materialize(models.score(r.model, test))
        m = evaluate.binary_metrics(scored)
        parts.append(m.unpivot([], ["accuracy", "precision", "recall", "f1"], "name", "value")
                     .select(F.lit(r.name).alias("model"), F.lit("metric").alias("section"), "name",
                             F.lit(None).cast("int").alias("point"), "value"))
        auc = evaluate.roc_auc(scored)
        parts.append(auc.select(F.lit(r.name).alias("model"), F.lit("metric").alias("section"),
                                F.lit("roc_auc").alias("name"), F.lit(None).cast("int").alias("point"),
                                F.col("auc").alias("value")))
        roc = evaluate.roc_curve(scored)
        for col in ("fpr", "tpr", "threshold"):
            parts.append(roc.select(F.lit(r.name).alias("model"), F.lit("roc").alias("section"),
                                    F.lit(col).alias("name"), "point", F.col(col).alias("value")))
        rep = evaluate.classification_report(scored)
        for col in ("precision", "recall", "f1", "support"):
            parts.append(rep.select(F.lit(r.name).alias("model"), F.lit("report").alias("section"),
                                    F.concat(F.col("row"), F.lit(":"), F.lit(col)).alias("name"),
                                    F.lit(None).cast("int").alias("point"), F.col(col).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


