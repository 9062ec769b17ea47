"""Preprocessing estimators for MLlib pipelines, each fitted by one aggregate.

``MedianImputer`` fills nulls with the exact median (the mean of the two
middle values for an even count), ``ModeImputer`` with the most frequent
value (smallest on a tie, any column type), and ``Standardizer`` scales to
(x - mean) / population standard deviation, with a zero deviation taken as
1. Fitting runs one aggregate over the training rows; only the learned
numbers come back to the driver, and transforming is a projection. With a
``weightCol``, a row counts as often as that whole number says.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS


class _Learned(Params):
    values = Param(Params._dummy(), "values", "learned value per input column, as text",
                   typeConverter=TypeConverters.toListString)
    scales = Param(Params._dummy(), "scales", "learned divisor per input column",
                   typeConverter=TypeConverters.toListFloat)


class _ColumnsEstimator(Estimator, HasInputCols, HasOutputCols, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, weightCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _pairs(self):
        outs = self.getOutputCols() if self.isSet(self.outputCols) else self.getInputCols()
        return list(zip(self.getInputCols(), outs))

    def _times(self) -> Column | None:
        name = self.getWeightCol() if self.isSet(self.weightCol) else None
        return None if name is None else F.col(name)


class FillModel(Model, HasInputCols, HasOutputCols, _Learned, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls of each input column with its learned value."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, values=None, asDouble=False):
        super().__init__()
        self.asDouble = Param(self, "asDouble", "output the filled column as double",
                              typeConverter=TypeConverters.toBoolean)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        as_double = self.getOrDefault(self.asDouble) if self.isDefined(self.asDouble) else False
        cols = {}
        for (c, out), v in zip(zip(self.getInputCols(), self.getOutputCols()), self.getOrDefault(self.values)):
            kind = "double" if as_double else df.schema[c].dataType
            value = F.lit(None) if v is None else F.lit(v)
            cols[out] = F.coalesce(F.col(c).cast(kind), value.cast(kind))
        return df.withColumns(cols)


class MedianImputer(_ColumnsEstimator):
    """Fill nulls with each column's exact median; outputs are doubles."""

    def _fit(self, df: DataFrame) -> FillModel:
        pairs = self._pairs()
        times = 1 if self._times() is None else self._times()
        row = df.agg(*[F.percentile(F.col(c), 0.5, times).cast("double").alias(c) for c, _ in pairs]).first()
        values = [None if row[c] is None else repr(float(row[c])) for c, _ in pairs]
        return FillModel(inputCols=[c for c, _ in pairs], outputCols=[o for _, o in pairs],
                         values=values, asDouble=True)


class ModeImputer(_ColumnsEstimator):
    """Fill nulls with each column's most frequent value, the smallest on a tie."""

    def _fit(self, df: DataFrame) -> FillModel:
        pairs = self._pairs()
        if self._times() is None:
            row = df.agg(*[F.mode(F.col(c), True).cast("string").alias(c) for c, _ in pairs]).first()
        else:
            row = {c: self._most_frequent(df, c) for c, _ in pairs}
        return FillModel(inputCols=[c for c, _ in pairs], outputCols=[o for _, o in pairs],
                         values=[row[c] for c, _ in pairs])

    def _most_frequent(self, df: DataFrame, c: str) -> str | None:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.sum(self._times()).alias("_times"))
        first = counts.orderBy(F.desc("_times"), c).select(F.col(c).cast("string")).first()
        return first and first[0]


class ScaleModel(Model, HasInputCols, HasOutputCols, _Learned, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / scale per column."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, values=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = [float(v) for v in self.getOrDefault(self.values)]
        scales = self.getOrDefault(self.scales)
        return df.withColumns({
            out: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for (c, out), m, s in zip(zip(self.getInputCols(), self.getOutputCols()), means, scales)
        })


class Standardizer(_ColumnsEstimator):
    """Scale to (x - mean) / population standard deviation; a zero deviation counts as 1."""

    def _fit(self, df: DataFrame) -> ScaleModel:
        pairs, times = self._pairs(), self._times()
        if times is None:
            row = df.agg(*[F.avg(c).alias(f"m_{c}") for c, _ in pairs], *[F.stddev_pop(c).alias(f"s_{c}") for c, _ in pairs]).first()
        else:
            def mean(of: dict[str, Column]) -> dict:
                return df.agg(*[(F.sum(v * times) / F.sum(F.when(v.isNotNull(), times))).alias(c) for c, v in of.items()]).first().asDict()

            row = mean({f"m_{c}": F.col(c).cast("double") for c, _ in pairs})
            squares = mean({f"s_{c}": F.pow(F.col(c) - F.lit(row[f"m_{c}"]), 2) for c, _ in pairs})
            row |= {c: v and math.sqrt(v) for c, v in squares.items()}
        means = [repr(float(row[f"m_{c}"] or 0.0)) for c, _ in pairs]
        scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c, _ in pairs]
        return ScaleModel(inputCols=[c for c, _ in pairs], outputCols=[o for _, o in pairs],
                          values=means, scales=scales)


def preprocessing_pipeline(times: str | None = None) -> Pipeline:
    """Median fill and scaling of the numeric inputs, mode fill and one-hot of the categorical ones.

    Output columns: ``num__<column>`` (scaled doubles) and ``features`` (the
    assembled vector: numerics first, then each category's slots in label
    order). A category value not seen when fitting encodes as all zeros:
    the indexer keeps it as an extra index, and the encoder drops that last
    slot. ``times`` names a column that says how often each row occurs.
    """
    return Pipeline(stages=[
        MedianImputer(inputCols=list(NUMERIC_INPUTS), outputCols=[f"_med_{c}" for c in NUMERIC_INPUTS], weightCol=times),
        Standardizer(inputCols=[f"_med_{c}" for c in NUMERIC_INPUTS], outputCols=[f"num__{c}" for c in NUMERIC_INPUTS],
                     weightCol=times),
        ModeImputer(inputCols=list(CATEGORICAL_INPUTS), outputCols=[f"_mode_{c}" for c in CATEGORICAL_INPUTS], weightCol=times),
        StringIndexer(
            inputCols=[f"_mode_{c}" for c in CATEGORICAL_INPUTS],
            outputCols=[f"_idx_{c}" for c in CATEGORICAL_INPUTS],
            handleInvalid="keep", stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(
            inputCols=[f"_idx_{c}" for c in CATEGORICAL_INPUTS],
            outputCols=[f"_vec_{c}" for c in CATEGORICAL_INPUTS],
            dropLast=True, handleInvalid="error",
        ),
        VectorAssembler(
            inputCols=[f"num__{c}" for c in NUMERIC_INPUTS] + [f"_vec_{c}" for c in CATEGORICAL_INPUTS],
            outputCol="features",
        ),
    ])


def category_labels(prepared) -> list[list[str]]:
    """The values seen when fitting, per categorical input of a fitted ``preprocessing_pipeline``."""
    return next(s for s in prepared.stages if hasattr(s, "labelsArray")).labelsArray


def slot_names(prepared) -> list[str]:
    """Names of the assembled slots of a fitted ``preprocessing_pipeline``."""
    names = [f"num__{c}" for c in NUMERIC_INPUTS]
    for c, labels in zip(CATEGORICAL_INPUTS, category_labels(prepared)):
        names += [f"cat__{c}_{v}" for v in labels]
    return names
