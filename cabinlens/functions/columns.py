"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens.roles import NEGATIVE_NAME, POSITIVE_NAME, SURVEY, SurveyRoles


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_of(target: str | Column, roles: SurveyRoles = SURVEY) -> Column:
    """1.0 for exactly the positive value, 0.0 for exactly the negative one, else null.

    The mapping is fixed by name, so it never flips with class frequencies.
    """
    t = col_of(target)
    return F.when(t == F.lit(roles.positive), F.lit(1.0)).when(t == F.lit(roles.negative), F.lit(0.0)).cast("double")


def present(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """The value as it is, or null where it is NaN (for floating-point columns)."""
    x = col_of(c)
    if data_type is None or isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(x), x)
    return x


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """Null, plus the empty string in string columns and NaN in floating-point ones."""
    x = col_of(c)
    if isinstance(data_type, T.StringType):
        return x.isNull() | (x == F.lit(""))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def as_text(c: str | Column) -> Column:
    """The value as text; integers come out in plain decimal digits."""
    return col_of(c).cast("string")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half up on the decimal a double stands for (0.2565 -> 0.257 at 3 places).

    The double is read as its shortest decimal form, so a value stored as
    0.5205 is a tie and rounds up, whatever its binary expansion.
    """
    return F.round(col_of(c).cast(T.DecimalType(38, 18)), places)


def format_fixed(c: str | Column, places: int = 3) -> Column:
    """Text with a leading digit and exactly ``places`` decimals, after half-up rounding."""
    x = col_of(c)
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", round_half_up(x, places).cast("double")))


def format_probabilities(probability: str | Column, places: int = 3) -> Column:
    """An array of probabilities as an array of fixed-decimal strings; null stays null."""
    return F.transform(col_of(probability), lambda x: format_fixed(x, places))


def vector_element(vector: str | Column, index: int) -> Column:
    """Element ``index`` of an ML vector column; a null vector gives null."""
    v = col_of(vector)
    return F.when(v.isNotNull(), vector_to_array(v)).getItem(index)


def decode_prediction(prediction: str | Column) -> Column:
    """1.0 to the positive class name, 0.0 to the negative one, anything else to null."""
    p = col_of(prediction)
    return F.when(p == 1.0, F.lit(POSITIVE_NAME)).when(p == 0.0, F.lit(NEGATIVE_NAME))


def split_bucket(key: str | Column, seed: int, buckets: int = 100) -> Column:
    """A bucket in [0, buckets) that depends only on the key and the seed.

    The first 8 hex digits of md5('<seed>:<key>') read as an integer, so the
    bucket is the same in any engine, partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
