"""Table profiling: shape, gaps, distinct values, summary statistics, correlations.

Each report is one aggregation pass over the table whatever the column count:
per-column statistics are computed side by side in a single ``agg`` and turned
into rows afterwards, or the columns are unpivoted into (column, value) pairs
and grouped once.  Partial aggregation runs before every shuffle, so a value
that fills a third of the table costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens.functions.columns import as_text, is_missing, present
from cabinlens.roles import SURVEY, SurveyRoles


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _rows_from_struct(wide: DataFrame, entries: Sequence[tuple[str, dict]], name_col: str = "column_name") -> DataFrame:
    """Turn one wide row of aggregates into one row per entry via ``inline``."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[expr.alias(field) for field, expr in fields.items()])
        for name, fields in entries
    ]
    return wide.select(F.inline(F.array(*structs)))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column: nulls, '' in string columns, NaN in floating-point ones."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(is_missing(c, _dtype(df, c))).alias(f"m{i}") for i, c in enumerate(columns)])
    entries = [(c, {"missing_count": F.col(f"m{i}").cast("bigint")}) for i, c in enumerate(columns)]
    return _rows_from_struct(wide, entries)


def column_values(df: DataFrame, columns: Sequence[str], keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``columns`` into (column_name, value) rows, values as text.

    Double columns pass through ``x + 0.0`` first so -0.0 and 0.0 read as one value.
    """
    cols = []
    for c in columns:
        dt = _dtype(df, c)
        x = F.col(c) + F.lit(0.0) if isinstance(dt, (T.DoubleType, T.FloatType)) else F.col(c)
        cols.append(as_text(x).alias(c))
    long = df.select(*cols).unpivot([], list(columns), "column_name", "value")
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct non-null value of each column, as (column_name, value) text rows."""
    return column_values(df, columns).distinct()


def _comparable(df: DataFrame, name: str) -> tuple[str, Column]:
    """A column as the narrowest of three types that keeps its values apart: bigint, double or string."""
    kind, value = _dtype(df, name), F.col(name)
    if isinstance(kind, T.TimestampType):
        # As local text, two instants meet when clocks go back.
        return "bigint", F.unix_micros(value)
    if isinstance(kind, T.DateType):
        return "bigint", F.unix_date(value).cast("bigint")
    if isinstance(kind, (T.IntegralType, T.BooleanType)):
        return "bigint", value.cast("bigint")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return "double", value.cast("double")
    text = as_text(value)
    return "string", F.when(F.octet_length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column; 0 for an all-null column.

    Numbers, dates and instants are compared as numbers, and texts over 64 bytes by their SHA-256
    digest, so a column of long comments or of distinct times shuffles a few bytes per value.
    """
    columns = list(columns or df.columns)
    typed: dict[str, list[tuple[str, Column]]] = {}
    for name in columns:
        kind, value = _comparable(df, name)
        typed.setdefault(kind, []).append((name, value))
    found = df.sparkSession.createDataFrame([(c, 0) for c in columns], "column_name string, distinct_count long")
    for group in typed.values():
        long = df.select(*[value.alias(name) for name, value in group]).unpivot([], [name for name, _ in group], "column_name", "value")
        counts = long.where("value is not null").distinct().groupBy("column_name").agg(F.count("*").alias("distinct_count"))
        found = found.unionAll(counts)
    return found.groupBy("column_name").agg(F.max("distinct_count").alias("distinct_count"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(columns)])
    entries = [(c, {"approx_distinct": F.col(f"d{i}").cast("bigint")}) for i, c in enumerate(columns)]
    return _rows_from_struct(wide, entries)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of the non-null, non-NaN values per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = present(F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        (
            c,
            {
                "n_values": F.col(f"n{i}").cast("bigint"),
                "mean": F.col(f"a{i}"),
                "stddev": F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")),
                "min_value": F.col(f"lo{i}"),
                "max_value": F.col(f"hi{i}"),
            },
        )
        for i, c in enumerate(columns)
    ]
    return _rows_from_struct(wide, entries)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value), null values forming their own bucket."""
    return column_values(df, columns, keep_nulls=True).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`value_counts` with each value's percentage of the table's rows.

    The row count is one scalar taken before the grouping (Parquet answers it from
    file footers), so no window gathers a column's buckets into one task.
    """
    total = df.count()
    counts = value_counts(df, columns)
    pct = F.lit(100.0) * F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select("column_name", "value", "n", pct.alias("pct"))


def distribution(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Rows per exact value of one column, null included, without binning."""
    return df.groupBy(F.col(column).alias(alias or column)).agg(F.count(F.lit(1)).alias("n"))


def grid_density(df: DataFrame, x: str, y: str, width: int, x_name: str, y_name: str) -> DataFrame:
    """Counts on a ``width`` grid of two numeric columns, over rows where both are present."""
    px, py = present(F.col(x).cast("double")), present(F.col(y).cast("double"))
    cells = df.where(px.isNotNull() & py.isNotNull()).select(
        (F.floor(px / width) * width).cast("bigint").alias(x_name),
        (F.floor(py / width) * width).cast("bigint").alias(y_name),
    )
    return cells.groupBy(x_name, y_name).agg(F.count(F.lit(1)).alias("n"))


#: What a pair of columns adds up over the rows that hold both: how many, sums, squares, product, and the range of each.
_PAIR_SUMS = ("n", "sa", "sb", "saa", "sbb", "sab")
_PAIR_RANGES = ("least_a", "most_a", "least_b", "most_b")


def _pair_sums(x: np.ndarray) -> dict[str, np.ndarray]:
    """Matrices of the pair sums and ranges over one block of rows; missing values are NaN."""
    held = ~np.isnan(x)
    value, here = np.where(held, x, 0.0), held.astype(float)
    sums, squares = value.T @ here, (value * value).T @ here
    least, most = (np.repeat(f(np.where(held, x, edge), axis=0, initial=edge)[:, None], x.shape[1], axis=1) for f, edge in ((np.min, np.inf), (np.max, -np.inf)))
    for other in np.flatnonzero(~held.all(axis=0)):
        rows = x[held[:, other]]
        least[:, other] = np.fmin.reduce(rows, axis=0, initial=np.inf)
        most[:, other] = np.fmax.reduce(rows, axis=0, initial=-np.inf)
    return {
        "n": here.T @ here, "sa": sums, "sb": sums.T, "saa": squares, "sbb": squares.T, "sab": value.T @ value,
        "least_a": least, "most_a": most, "least_b": least.T, "most_b": most.T,
    }


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both values are present.

    Each task multiplies blocks of rows with their transpose, next to the same products of masks
    that mark the values present, and adds the results up; Spark adds up the tasks' matrices.  Values
    are shifted by one seen near the start of the table, so the sums stay well conditioned.  r is
    null for fewer than 2 rows or a constant side; the matrix is mirrored, so r(a, b) equals r(b, a).
    """
    columns = list(columns)
    k = len(columns)
    values = df.select(*[present(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)])
    seen = values.limit(1000).agg(*[F.min(c).alias(c) for c in values.columns]).first()
    shift = np.array([0.0 if low is None or np.isinf(low) else low for low in seen])
    first, second = np.triu_indices(k)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = _pair_sums(np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float) - shift)
                if total is not None:
                    found = {name: (np.minimum if "least" in name else np.maximum if "most" in name else np.add)(total[name], part) for name, part in found.items()}
                total = found
        if total is not None:
            yield pa.record_batch({"i": first.astype(np.int32), "j": second.astype(np.int32)} | {name: part[first, second] for name, part in total.items()})

    schema = "i int, j int, " + ", ".join(f"{name} double" for name in (*_PAIR_SUMS, *_PAIR_RANGES))
    pairs = df.sparkSession.createDataFrame([(int(i), int(j)) for i, j in zip(first, second)], "i int, j int")
    totals = values.mapInArrow(multiply, schema).groupBy("i", "j").agg(
        *[F.sum(name).alias(name) for name in _PAIR_SUMS],
        *[(F.max(f"most_{side}") > F.min(f"least_{side}")).alias(f"varies_{side}") for side in "ab"],
    )
    totals = pairs.join(totals, ["i", "j"], "left")
    n = F.coalesce("n", F.lit(0.0))
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    bounded = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
    r = F.when((n >= 2) & F.col("varies_a") & F.col("varies_b") & (sxx > 0) & (syy > 0), F.when(F.col("i") == F.col("j"), 1.0).otherwise(bounded))
    names = F.array(*[F.lit(c) for c in columns])
    a, b = names.getItem(F.col("i")), names.getItem(F.col("j"))
    one, other = F.struct(a.alias("col_a"), b.alias("col_b")), F.struct(b.alias("col_a"), a.alias("col_b"))
    mirrored = F.when(F.col("i") == F.col("j"), F.array(one)).otherwise(F.array(one, other))
    found = totals.select(F.explode(mirrored).alias("pair"), n.cast("bigint").alias("n_pairs"), r.alias("r"))
    return found.select("pair.col_a", "pair.col_b", "n_pairs", "r")


def column_roles(df: DataFrame, key: str, target: str, continuous: Sequence[str]) -> DataFrame:
    """Split columns by type and role, reading only the schema.

    Given roles win; otherwise strings are categories, other numbers ratings and
    everything else 'other'.
    """
    rows = []
    for pos, f in enumerate(df.schema.fields):
        if f.name == key:
            role = "key"
        elif f.name == target:
            role = "target"
        elif f.name in continuous:
            role = "continuous"
        elif isinstance(f.dataType, T.StringType):
            role = "category"
        elif isinstance(f.dataType, T.NumericType):
            role = "rating"
        else:
            role = "other"
        rows.append((f.name, pos, f.dataType.simpleString(), role))
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string, role string")


def profile_table(df: DataFrame, dataset: str, roles: SurveyRoles = SURVEY) -> DataFrame:
    """Per column: type, role, row count, missing count and exact distinct count.

    The gaps and the row count come from one aggregation, the distinct counts from
    one unpivot-and-group; the two small results are joined by column name.
    """
    spark: SparkSession = df.sparkSession
    columns = df.columns
    gaps = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(c, _dtype(df, c))).alias(f"m{i}") for i, c in enumerate(columns)],
    )
    gap_rows = gaps.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").cast("bigint").alias("row_count"),
                        F.col(f"m{i}").cast("bigint").alias("missing_count"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    meta = spark.createDataFrame(
        [(c, df.schema[c].dataType.simpleString(), roles.role_of(c)) for c in columns],
        "column_name string, data_type string, role string",
    )
    distinct = distinct_counts(df, columns)
    return (
        meta.join(gap_rows, "column_name").join(distinct, "column_name")
        .select(
            F.lit(dataset).alias("dataset"),
            "column_name",
            "data_type",
            "role",
            "row_count",
            "missing_count",
            "distinct_count",
        )
    )
