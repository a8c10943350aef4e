"""Feature engineering with ``pyspark.ml``: assemble, fit, transform, flatten.

Estimators compute their statistics with distributed aggregations (column
summaries, quantile sketches, frequency counts); the fitted models are small
(a few numbers per feature) and transform row by row on the executors.
Vectors are returned as ``array<double>`` so results are plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.relational import join_small_dimension


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate numeric columns (and vectors) into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col), "float64")


def fit_transform(stage: Estimator | Transformer, df: DataFrame) -> DataFrame:
    model = stage.fit(df) if isinstance(stage, Estimator) else stage
    return model.transform(df)


def vector_stage(df: DataFrame, cols: Sequence[str], stage: Estimator | Transformer,
                 keep: Sequence[str], out: str) -> DataFrame:
    """Assemble ``cols`` into ``features``, apply ``stage`` (features -> out), flatten to an array."""
    assembled = assemble(df, cols)
    return fit_transform(stage, assembled).select(*keep, as_array(out).alias(out))


def frequency_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Index values by descending frequency, ties by the smaller value, from 0.

    Counting runs as one distributed aggregation; the ranking then runs over
    the distinct values only, which is joined back (broadcast if there are few).
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.withColumn(out, (F.row_number().over(Window.orderBy(F.desc("_n"), F.asc(col))) - 1)
                               .cast("double")).drop("_n")
    return join_small_dimension(df, ranked, col, "left")
