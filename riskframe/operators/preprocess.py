"""Feature preprocessing as saveable ``pyspark.ml`` stages.

Numeric features are imputed with the exact training median and then
standardised by the training mean and *population* deviation (divided by 1
when the deviation is 0). Category features are imputed with the commonest
training value (smallest on a tie) and one-hot encoded with one indicator
per sorted training category; an unseen value gives all zeros.

Spark's own ``Imputer`` (approximate median, no strings) and
``StandardScaler`` (sample deviation, no centring by default) compute other
numbers, hence the small estimators here. Each learns its statistics with
one distributed aggregation and stores them in ``Param``s, so a whole
``PipelineModel`` saves and reloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles

NUMERIC_FEATURES = [
    "TotalAmount", "AvgAmount", "StdAmount", "TransactionCount",
    "TransactionSpan", "Recency", "Frequency", "Monetary",
]
CATEGORY_FEATURES = ["ProductCategory", "ChannelId"]
FEATURES_COL = "features"


class _HasValues(Params):
    values = Param(Params._dummy(), "values", "learned value per input column", TypeConverters.toList)


class FillModel(Model, HasInputCols, HasOutputCols, _HasValues, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls of each input column with its learned value."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c, o, v in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.values)):
            src = F.col(c).cast("double") if isinstance(v, (int, float)) else F.col(c)
            cols[o] = F.coalesce(src, F.lit(v))
        return df.withColumns(cols)


class MedianImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills numeric nulls with the exact, interpolated median of the fitting rows (as double)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> FillModel:
        cols = self.getInputCols()
        q = exact_quantiles(df, cols, [0.5])
        empty = [c for c in cols if q[c]["n"] == 0]
        if empty:
            raise ValueError(f"cannot impute all-null columns: {empty}")
        return FillModel(inputCols=cols, outputCols=self.getOutputCols(), values=[float(q[c][0.5]) for c in cols])


def most_frequent(df: DataFrame, col: str):
    """Commonest non-null value of ``col``, smallest on a tie (None when all null).

    A map-side combined count per distinct value, then a top-1.
    """
    row = (
        df.filter(F.col(col).isNotNull()).groupBy(col).count()
        .orderBy(F.desc("count"), F.asc(col)).limit(1).collect()
    )
    return row[0][col] if row else None


class ModeImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills category nulls with the commonest value of the fitting rows."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> FillModel:
        cols = self.getInputCols()
        values = [most_frequent(df, c) for c in cols]
        empty = [c for c, v in zip(cols, values) if v is None]
        if empty:
            raise ValueError(f"cannot impute all-null columns: {empty}")
        return FillModel(inputCols=cols, outputCols=self.getOutputCols(), values=values)


class _HasShiftScale(Params):
    shifts = Param(Params._dummy(), "shifts", "subtracted per column", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "divisor per column", TypeConverters.toListFloat)


class AffineModel(Model, HasInputCols, HasOutputCols, _HasShiftScale, DefaultParamsReadable, DefaultParamsWritable):
    """(x - shift) / scale per column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, shifts=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                o: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                for c, o, m, s in zip(
                    self.getInputCols(), self.getOutputCols(),
                    self.getOrDefault(self.shifts), self.getOrDefault(self.scales),
                )
            }
        )


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centres by the mean and divides by the population deviation (1 when it is 0)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> AffineModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c) for c in cols], *[F.stddev_pop(c) for c in cols]).collect()[0]
        k = len(cols)
        means = [float(row[i]) if row[i] is not None else 0.0 for i in range(k)]
        sds = [float(row[k + i]) if row[k + i] else 1.0 for i in range(k)]
        return AffineModel(inputCols=cols, outputCols=self.getOutputCols(), shifts=means, scales=sds)


def preprocessor(numeric: Sequence[str] = NUMERIC_FEATURES, categories: Sequence[str] = CATEGORY_FEATURES,
                 output: str = FEATURES_COL) -> Pipeline:
    """Unfitted pipeline: impute + scale numerics, impute + one-hot categories, assemble.

    The indexer puts unseen values last and the encoder drops the last place,
    so an unseen value has no indicator set.
    """
    numeric, categories = list(numeric), list(categories)
    imputed = [f"{c}__imp" for c in numeric]
    scaled = [f"{c}__std" for c in numeric]
    cat_imp = [f"{c}__imp" for c in categories]
    idx = [f"{c}__idx" for c in categories]
    vec = [f"{c}__vec" for c in categories]
    return Pipeline(
        stages=[
            MedianImputer(inputCols=numeric, outputCols=imputed),
            PopulationScaler(inputCols=imputed, outputCols=scaled),
            ModeImputer(inputCols=categories, outputCols=cat_imp),
            StringIndexer(inputCols=cat_imp, outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
            VectorAssembler(inputCols=scaled + vec, outputCol=output),
        ]
    )


def feature_names(fitted, numeric: Sequence[str] = NUMERIC_FEATURES,
                  categories: Sequence[str] = CATEGORY_FEATURES) -> list[str]:
    """Design-matrix names: numerics, then ``<column>_<value>`` per sorted training category."""
    from pyspark.ml.feature import StringIndexerModel

    indexer = next(s for s in fitted.stages if isinstance(s, StringIndexerModel))
    names = list(numeric)
    for c, labels in zip(categories, indexer.labelsArray):
        names += [f"{c}_{v}" for v in labels]
    return names
