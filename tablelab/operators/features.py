"""Feature preparation with Spark ML transformers and estimators.

Estimators here (indexers, scalers) learn small per-column statistics in
one distributed pass; the transforms are row-local and never shuffle.
Vectors are turned into plain arrays only for output, and only when their
width is small and fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR_JSON = T.StructType([T.StructField("v", VectorUDT())])


def assemble(df: DataFrame, inputs: Sequence[str], output: str = "features", skip_invalid: bool = True) -> DataFrame:
    """Concatenate numeric columns into one vector, in order.

    Rows with a null or NaN input are skipped (``handleInvalid='skip'``)
    rather than failing the job.
    """
    handle = "skip" if skip_invalid else "error"
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle).transform(df)


def vector_values(c: Column | str) -> Column:
    """A vector column as ``array<double>`` (for narrow, fixed-width vectors)."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c, "float64")


def sparse_vector(indices: Column | str, values: Column | str, size: int) -> Column:
    """Build a sparse ML vector of ``size`` slots from index and value arrays.

    The vector's JSON form is assembled and parsed inside the JVM, so no
    Python worker is involved and the vector never becomes dense.
    """
    i = F.col(indices) if isinstance(indices, str) else indices
    v = F.col(values) if isinstance(values, str) else values
    js = F.concat(
        F.lit(f'{{"v":{{"type":0,"size":{int(size)},"indices":'),
        F.to_json(i),
        F.lit(',"values":'),
        F.to_json(v),
        F.lit("}}"),
    )
    return F.from_json(js, _VECTOR_JSON)["v"]


def index_strings(df: DataFrame, input_col: str, output_col: str, keep_unseen: bool = True):
    """Fit a frequency-ranked index: most frequent value 0, ties alphabetical.

    Returns the fitted model; ``keep_unseen`` gives values first seen at
    scoring time their own index instead of failing.
    """
    indexer = StringIndexer(
        inputCol=input_col,
        outputCol=output_col,
        stringOrderType="frequencyDesc",
        handleInvalid="keep" if keep_unseen else "error",
    )
    return indexer.fit(df)


def one_hot(df: DataFrame, index_col: str, output_col: str):
    """Fit a k-1 slot indicator encoding of an index column (last is all zeros)."""
    return OneHotEncoder(inputCols=[index_col], outputCols=[output_col], dropLast=True).fit(df)


def index_vector_categories(df: DataFrame, input_col: str, output_col: str, max_categories: int = 20):
    """Fit a slot-wise category index for vector slots with few distinct values.

    A slot with at most ``max_categories`` values is categorical; its values
    map to their rank in ascending order, with 0.0 always index 0.
    """
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories).fit(df)


def standard_scale(df: DataFrame, input_col: str, output_col: str):
    """Fit division by each slot's sample standard deviation, without centring.

    A constant slot scales to 0.0.
    """
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True).fit(df)


def fit_with_categories(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], model, output: str = "features"
) -> PipelineModel:
    """Index and one-hot encode categories, assemble them after the numbers, fit ``model``.

    All stages are fitted on ``train`` and applied unchanged to other rows. The
    rarest category has no indicator of its own: it is the base that the others
    are compared with, so the indicators are independent beside an intercept.
    Nulls and categories first seen at scoring time count as that base.
    """
    stages, encoded = [], []
    for c in categorical:
        labels = StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="skip").fit(train).labels
        if len(labels) < 2:
            continue  # one category tells rows apart no better than the intercept
        stages.append(StringIndexerModel.from_labels(labels[:-1], c, f"{c}_index", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_index"], outputCols=[f"{c}_vec"], dropLast=True))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol=output, handleInvalid="skip"))
    return Pipeline(stages=[*stages, model]).fit(train)
