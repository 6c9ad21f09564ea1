"""Feature preparation: median fill, category indexing, one-hot blocks, assembly.

The model's stages are stock MLlib stages where they fit (``StringIndexer``,
``OneHotEncoder``, ``VectorAssembler``), fitted once over all categorical
columns so a fit costs one pass instead of one per column.  The median fill
is :class:`MedianImputer`, whose exact median comes from the bounded-memory
selection in :mod:`attrition.operators.quantiles` rather than a sketch that
holds every value.

The table-shaped functions (``level_frequencies``, ``string_index_table``,
``one_hot_table``) express the same fitted state as DataFrames: frequency
counts are an aggregate with map-side merging, and the vocabulary -- one row
per level, bounded by category cardinality and size-checked -- is fetched
once and applied as literal map lookups, so encoding rows needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasRelativeError
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.common import small_table
from attrition.operators.quantiles import approx_median, lower_median


class _MedianParams(HasInputCols, HasOutputCols, HasRelativeError):
    pass


class MedianImputer(Estimator, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill null and NaN with the median of the fitted rows.

    ``relativeError=0`` (the default) gives the exact lower median -- the
    smallest value with at least half the values at or below it, always an
    observed value.  A positive value uses a mergeable sketch with that rank
    error.  A column with no present value fails at fit.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, relativeError=0.0):
        super().__init__()
        self._setDefault(relativeError=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        rel = self.getOrDefault(self.relativeError)
        medians = []
        for c in self.getInputCols():
            value, _ = lower_median(dataset, c) if rel <= 0 else approx_median(dataset, c, rel)
            medians.append(value)
        model = MedianImputerModel(
            inputCols=self.getInputCols(), outputCols=self.getOutputCols(), medians=medians
        )
        return self._copyValues(model)


class MedianImputerModel(Model, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fill value per input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, medians=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getMedians(self) -> list[float]:
        return self.getOrDefault(self.medians)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, o, m in zip(self.getInputCols(), self.getOutputCols(), self.getMedians()):
            x = F.col(c).cast("double")
            cols[o] = F.when(x.isNull() | F.isnan(x), F.lit(float(m))).otherwise(x)
        return dataset.withColumns(cols)


def fill_missing(df: DataFrame, col: str, value: float, out: str | None = None) -> DataFrame:
    x = F.col(col).cast("double")
    return df.withColumn(out or col, F.when(x.isNull() | F.isnan(x), F.lit(float(value))).otherwise(x))


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, frequency) for every value of every column, null included."""
    cols = list(columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=cols, variableColumnName="column_name", valueColumnName="level"
    )
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("frequency"))


def string_index_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Vocabulary of each column: most frequent level first, ties by ascending text.

    Null is not a level: it gets index k (the column's level count), which is
    also the index of any unseen value.  Every column gets a null row, with
    frequency 0 when it has no nulls.  One aggregate over the data, then one
    window over the (small) frequency table in which null sorts last -- so
    the null row is numbered k.  Columns: column_name, level, frequency,
    level_index.
    """
    freq = level_frequencies(df, columns)
    null_rows = df.sparkSession.createDataFrame(
        [(c, None, 0) for c in columns], "column_name string, level string, frequency bigint"
    )
    merged = freq.unionByName(null_rows).groupBy("column_name", "level").agg(
        F.sum("frequency").cast("bigint").alias("frequency")
    )
    order = Window.partitionBy("column_name").orderBy(
        F.col("level").isNull().asc(), F.col("frequency").desc(), F.col("level").asc()
    )
    return merged.withColumn("level_index", (F.row_number().over(order) - 1).cast("int")).select(
        "column_name", "level", "frequency", "level_index"
    )


def one_hot_table(rows: DataFrame, vocabulary: DataFrame, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """(key..., column_name, width, hot_slot) for each row and categorical column.

    width is the column's level count k (the unseen slot is dropped); hot_slot
    is the level's index, or null for a null or unseen value (all zeros).  The
    rows' values are joined with the vocabulary, which is broadcast when it is
    small and shuffled otherwise, so a column may have any number of levels.
    """
    small = small_table(vocabulary)
    vocabulary = vocabulary if small is None else F.broadcast(small)
    slots = vocabulary.filter(F.col("level").isNotNull()).select("column_name", "level", F.col("level_index").alias("hot_slot"))
    # One row per column: the null row's index is the level count.
    widths = vocabulary.filter(F.col("level").isNull()).select("column_name", F.col("level_index").alias("width"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])
    values = rows.select(*key, F.inline(cells))
    return values.join(F.broadcast(widths), "column_name", "left").join(slots, ["column_name", "level"], "left").select(
        *key, "column_name", F.coalesce("width", F.lit(0)).cast("int").alias("width"), "hot_slot")
