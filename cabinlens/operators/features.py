"""Feature pipelines built from stock Spark ML stages.

Two presets turn a response table into a model input vector:

* ``robust``: the 14 ratings as they are, the four continuous columns divided
  by their interquartile range (not centred), and one-hot profile categories;
  27 slots on clean data.
* ``pca``: one-hot categories and all 18 numeric columns divided by their
  sample standard deviation (not centred), projected on 10 principal components.

Both fill numeric gaps (null and NaN) with a training median first.  Category
indices follow falling frequency, ties alphabetical; a null or unseen value
takes the extra last index, which the one-hot encoder drops, so it encodes as
all zeros.  Everything is a stock stage, so a fitted pipeline saves and loads
with ``PipelineModel`` and no custom class; every statistic is fitted once on
training rows and scoring a row never depends on the other rows of its batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    PCA,
    Imputer,
    OneHotEncoder,
    RobustScaler,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinlens.roles import SURVEY, SurveyRoles

FIT_ERROR = 0.001  # Rank error of the medians and quartiles fitted by the stages.


def filled_name(c: str) -> str:
    return f"{c}_filled"


def median_imputer(columns: Sequence[str], relative_error: float = FIT_ERROR) -> Imputer:
    """Fill null and NaN with the column's training median (an observed value)."""
    return Imputer(
        inputCols=list(columns),
        outputCols=[filled_name(c) for c in columns],
        strategy="median",
        relativeError=relative_error,
    )


def category_stages(categories: Sequence[str]) -> list:
    """Frequency-ordered indexing and one-hot encoding; null and unseen values encode as zeros.

    Values are indexed with a one-character prefix, because ML attribute names
    may not be empty and '' is a value like any other; a shared prefix keeps the
    alphabetical tie order and null stays null.
    """
    keys = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"concat('=', `{c}`) AS `{c}_key`" for c in categories)
        + " FROM __THIS__"
    )
    indexer = StringIndexer(
        inputCols=[f"{c}_key" for c in categories],
        outputCols=[f"{c}_index" for c in categories],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in categories],
        outputCols=[f"{c}_vec" for c in categories],
        dropLast=True,
    )
    return [keys, indexer, encoder]


def robust_pipeline(roles: SurveyRoles = SURVEY, relative_error: float = FIT_ERROR, output: str = "features") -> Pipeline:
    """Ratings, IQR-scaled continuous columns and one-hot categories, in that order."""
    numeric = roles.numeric
    return Pipeline(
        stages=[
            median_imputer(numeric, relative_error),
            *category_stages(roles.categories),
            VectorAssembler(inputCols=[filled_name(c) for c in roles.continuous], outputCol="continuous_vec"),
            RobustScaler(
                inputCol="continuous_vec",
                outputCol="continuous_scaled",
                withCentering=False,
                withScaling=True,
                relativeError=relative_error,
            ),
            VectorAssembler(
                inputCols=[
                    *[filled_name(c) for c in roles.ratings],
                    "continuous_scaled",
                    *[f"{c}_vec" for c in roles.categories],
                ],
                outputCol=output,
            ),
        ]
    )


def pca_pipeline(roles: SurveyRoles = SURVEY, k: int = 10, relative_error: float = FIT_ERROR, output: str = "features") -> Pipeline:
    """One-hot categories and stddev-scaled numbers, projected on ``k`` principal components."""
    numeric = roles.numeric
    return Pipeline(
        stages=[
            median_imputer(numeric, relative_error),
            *category_stages(roles.categories),
            VectorAssembler(inputCols=[filled_name(c) for c in numeric], outputCol="numeric_vec"),
            StandardScaler(inputCol="numeric_vec", outputCol="numeric_scaled", withMean=False, withStd=True),
            VectorAssembler(inputCols=[*[f"{c}_vec" for c in roles.categories], "numeric_scaled"], outputCol="full_vec"),
            PCA(k=k, inputCol="full_vec", outputCol=output),
        ]
    )


def scale_expand_pipeline(columns: Sequence[str], method: str = "standard", relative_error: float = FIT_ERROR) -> Pipeline:
    """Median fill, then one scaler over ``columns``: by sample stddev or by IQR, never centred."""
    if method == "standard":
        scaler = StandardScaler(inputCol="expand_vec", outputCol="expand_scaled", withMean=False, withStd=True)
    elif method == "robust":
        scaler = RobustScaler(
            inputCol="expand_vec", outputCol="expand_scaled", withCentering=False, withScaling=True, relativeError=relative_error
        )
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    return Pipeline(
        stages=[
            median_imputer(columns, relative_error),
            VectorAssembler(inputCols=[filled_name(c) for c in columns], outputCol="expand_vec"),
            scaler,
        ]
    )


def expand_vector(df: DataFrame, vector: str, names: Sequence[str], suffix: str = "_scaled", drop: Sequence[str] = ()) -> DataFrame:
    """Split a vector column into one double column per name, in one projection.

    The vector becomes an array once (``vector_to_array``); a null vector gives
    nulls.  Columns in ``drop`` and the helper columns are left out.
    """
    arr = F.when(F.col(vector).isNotNull(), vector_to_array(F.col(vector)))
    tmp = df.withColumn("__arr", arr)
    keep = [c for c in df.columns if c not in set(drop)]
    return tmp.select(*keep, *[F.col("__arr").getItem(i).alias(f"{n}{suffix}") for i, n in enumerate(names)])


def as_array(vector: str | Column) -> Column:
    """An ML vector column as array<double>; null stays null."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.when(v.isNotNull(), vector_to_array(v))


def raw_vector_pipeline(columns: Sequence[str], output: str = "features", handle_invalid: str = "keep") -> VectorAssembler:
    """Concatenate numeric columns as they are; ``skip`` drops rows with a null or NaN input."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid)


def assemble_or_null(columns: Sequence[str]) -> Column:
    """The values as one array<double>, or null when any is null or NaN (a row to set aside)."""
    values = [F.col(c).cast("double") for c in columns]
    complete = F.lit(True)
    for v in values:
        complete = complete & v.isNotNull() & ~F.isnan(v)
    return F.when(complete, F.array(*values))
