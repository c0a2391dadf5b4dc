"""Quartiles, outlier fences, outlier audits and missing-value fills.

Quantiles are Greenwald-Khanna sketches (``percentile_approx``) computed for all
columns in one pass; only the fitted numbers (a few per column) reach the
driver, where they become literals of the next plan, so no join or broadcast
is needed to apply them.  NaN is treated as missing throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.functions.columns import present

FENCE_ERROR = 0.05  # Rank error of the quartiles behind the outlier fences.
FILL_ERROR = 0.001  # Rank error of the medians used as fills.


def _accuracy(relative_error: float) -> int:
    return max(1, math.ceil(1.0 / relative_error))


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], relative_error: float) -> dict[str, list]:
    """Approximate quantiles of the present values of each column, in one pass.

    Each result is an observed value whose rank is within ``relative_error * n``
    of ``p * n``; a column without values gives ``None`` for each probability.
    """
    acc = _accuracy(relative_error)
    row = df.agg(
        *[
            F.percentile_approx(present(F.col(c).cast("double")), list(probs), acc).alias(f"q{i}")
            for i, c in enumerate(columns)
        ]
    ).first()
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, c in enumerate(columns)}


@dataclass(frozen=True)
class Fence:
    column: str
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - 1.5 * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + 1.5 * (self.q3 - self.q1)


def iqr_fences(df: DataFrame, columns: Sequence[str], relative_error: float = FENCE_ERROR) -> list[Fence]:
    """Q1, Q3 and the 1.5 IQR fences of each column."""
    qs = quantiles(df, columns, [0.25, 0.75], relative_error)
    return [Fence(c, qs[c][0], qs[c][1]) for c in columns]


def fences_and_medians(
    df: DataFrame,
    fence_columns: Sequence[str],
    median_columns: Sequence[str],
    fence_error: float = FENCE_ERROR,
    median_error: float = FILL_ERROR,
) -> tuple[list[Fence], dict[str, float | None]]:
    """Quartile fences of some columns and median fills of others, from one pass."""
    fa, ma = _accuracy(fence_error), _accuracy(median_error)
    row = df.agg(
        *[F.percentile_approx(present(F.col(c).cast("double")), [0.25, 0.75], fa).alias(f"q{i}") for i, c in enumerate(fence_columns)],
        *[F.percentile_approx(present(F.col(c).cast("double")), 0.5, ma).alias(f"m{i}") for i, c in enumerate(median_columns)],
    ).first()
    fences = [
        Fence(c, *(row[f"q{i}"] if row[f"q{i}"] is not None else (None, None))) for i, c in enumerate(fence_columns)
    ]
    return fences, {c: row[f"m{i}"] for i, c in enumerate(median_columns)}


def audits(df: DataFrame, fences: Sequence[Fence]) -> tuple[DataFrame, DataFrame]:
    """The null audit of every column and the outlier audit of the fenced ones, from one pass.

    Both reports come from a single row of counts, so the table is scanned once.
    """
    from cabinlens.functions.columns import is_missing

    columns = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(c, df.schema[c].dataType)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.count_if(_outside(f.column, f)).alias(f"o{i}") for i, f in enumerate(fences)],
    ).first()
    spark = df.sparkSession
    nulls = spark.createDataFrame(
        [(c, row[f"m{i}"]) for i, c in enumerate(columns)], "column_name string, missing_count bigint"
    )
    total = row["rows"]
    outliers = spark.createDataFrame(
        [
            (f.column, f.lower, f.upper, row[f"o{i}"], (row[f"o{i}"] / total) if total else None)
            for i, f in enumerate(fences)
        ],
        "column_name string, lower double, upper double, outlier_count bigint, outlier_share double",
    )
    return nulls, outliers


def fences_frame(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(f.column, f.q1, f.q3, f.lower, f.upper) for f in fences],
        "column_name string, q1 double, q3 double, lower double, upper double",
    )


def _outside(column: str, fence: Fence):
    x = present(F.col(column).cast("double"))
    if fence.lower is None:
        return F.lit(False)
    return (x < F.lit(fence.lower)) | (x > F.lit(fence.upper))


def outlier_report(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Fences, count of values strictly outside them and their share of all rows, one pass."""
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_outside(f.column, f)).alias(f"o{i}") for i, f in enumerate(fences)],
    )
    structs = [
        F.struct(
            F.lit(f.column).alias("column_name"),
            F.lit(f.lower).cast("double").alias("lower"),
            F.lit(f.upper).cast("double").alias("upper"),
            F.col(f"o{i}").cast("bigint").alias("outlier_count"),
            (F.col(f"o{i}") / F.col("rows")).alias("outlier_share"),
        )
        for i, f in enumerate(fences)
    ]
    return wide.select(F.inline(F.array(*structs)))


def outlier_counts(df: DataFrame, fence: Fence, group: str) -> DataFrame:
    """Rows of each group, how many values of one column lie outside its fence, and their share."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(_outside(fence.column, fence)).alias("outlier_count"))
    return counts.select(
        F.lit(fence.column).alias("column_name"),
        group,
        F.lit(fence.lower).cast("double").alias("lower"),
        F.lit(fence.upper).cast("double").alias("upper"),
        "row_count",
        "outlier_count",
        (F.col("outlier_count") / F.col("row_count")).alias("outlier_share"),
    )


def outlier_rows(df: DataFrame, fence: Fence) -> DataFrame:
    """Rows whose value lies strictly outside the fence; nulls and NaN never match."""
    return df.where(_outside(fence.column, fence)).withColumns(
        {"lower": F.lit(fence.lower).cast("double"), "upper": F.lit(fence.upper).cast("double")}
    )


def median_fills(df: DataFrame, columns: Sequence[str], relative_error: float = FILL_ERROR) -> dict[str, float | None]:
    """An observed median of each column's present values, to fill its gaps."""
    qs = quantiles(df, columns, [0.5], relative_error)
    return {c: qs[c][0] for c in columns}


def mean_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The exact mean of each column's present values, as a double (never truncated)."""
    row = df.agg(*[F.avg(present(F.col(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def filled(column: str, fill: float | None):
    """The value as a double with null and NaN replaced by ``fill``."""
    x = present(F.col(column).cast("double"))
    return x if fill is None else F.coalesce(x, F.lit(float(fill)))


def impute(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace null and NaN in each column by its fill; the columns become doubles."""
    return df.withColumns({c: filled(c, v) for c, v in fills.items()})


def choose_imputation(df: DataFrame, columns: Sequence[str], relative_error: float = FILL_ERROR) -> DataFrame:
    """Per column, the fill (mean, then median) that changes the sample stddev least.

    Two passes whatever the column count: one for the stddev, mean and median,
    one for the stddev after each candidate fill.  The first candidate wins ties;
    a column with fewer than 2 values gets no choice.
    """
    acc = _accuracy(relative_error)
    first = df.agg(
        *[
            agg
            for i, c in enumerate(columns)
            for agg in (
                F.stddev_samp(present(F.col(c).cast("double"))).alias(f"s{i}"),
                F.count(present(F.col(c).cast("double"))).alias(f"n{i}"),
                F.avg(present(F.col(c).cast("double"))).alias(f"mean{i}"),
                F.percentile_approx(present(F.col(c).cast("double")), 0.5, acc).alias(f"median{i}"),
            )
        ]
    ).first()
    candidates = {
        c: [("mean", first[f"mean{i}"]), ("median", first[f"median{i}"])] for i, c in enumerate(columns)
    }
    second = df.agg(
        *[
            F.stddev_samp(filled(c, value)).alias(f"a{i}_{k}")
            for i, c in enumerate(columns)
            for k, (_, value) in enumerate(candidates[c])
        ]
    ).first()
    rows = []
    for i, c in enumerate(columns):
        before = first[f"s{i}"] if first[f"n{i}"] >= 2 else None
        if before is None:
            rows.append((c, None, None, None, None))
            continue
        best = None
        for k, (name, value) in enumerate(candidates[c]):
            after = second[f"a{i}_{k}"]
            change = abs(after - before)
            if best is None or change < best[0]:
                best = (change, name, value, after)
        rows.append((c, before, best[1], float(best[2]), best[3]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, stddev_before double, chosen string, fill_value double, stddev_after double"
    )
