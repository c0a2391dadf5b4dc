"""Profiling jobs agree with their SQL statements and with hand-checked edge cases."""

from __future__ import annotations

import math

import duckdb
import pytest

from cabinlens.operators import profile
from cabinlens.plans import profiling
from tests.oracle import assert_same, duck

CASES = [
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.value_shares, profiling.VALUE_SHARES_SQL),
    (profiling.age_distribution, profiling.AGE_DISTRIBUTION_SQL),
    (profiling.delay_density, profiling.DELAY_DENSITY_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (profiling.profile_surveys, profiling.PROFILE_SURVEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql, tol=1e-7)


def test_approx_distinct_within_tolerance(spark, small_dir):
    approx = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_distinct_counts(spark, small_dir).collect()}
    exact = {r["column_name"]: r["distinct_count"] for r in profiling.distinct_counts(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.15 * n, name


def test_missing_counts_edge_rows(spark):
    df = spark.createDataFrame(
        [("", float("nan"), 0), (None, None, 1), (" ", 1.0, None)], "s string, d double, i int"
    )
    got = {r["column_name"]: r["missing_count"] for r in profile.null_counts(df).collect()}
    assert got == {"s": 2, "d": 2, "i": 1}


def test_correlation_constant_and_pairwise_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 6.0), (4.0, 5.0, 8.0)], "a double, c double, b double"
    )
    got = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["r"]) for r in profile.correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert len(got) == 9
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None
    assert got[("a", "b")][0] == 3 and got[("a", "a")] == (4, 1.0)
    assert got[("a", "b")] == got[("b", "a")]
    assert math.isclose(got[("a", "b")][1], duckdb.sql("select corr(a, b) from (values (1.0, 2.0), (3.0, 6.0), (4.0, 8.0)) t(a, b)").fetchall()[0][0])


def test_distinct_counts_zero_for_all_null(spark):
    df = spark.createDataFrame([(None, "a"), (None, "")], "x int, s string")
    got = {r["column_name"]: r["distinct_count"] for r in profile.distinct_counts(df).collect()}
    assert got == {"x": 0, "s": 2}


def test_column_roles_schema_only(spark, small_dir):
    rows = {r["column_name"]: r for r in profiling.column_roles(spark, small_dir).collect()}
    assert rows["id"]["role"] == "key" and rows["id"]["data_type"] == "bigint" and rows["id"]["position"] == 0
    assert rows["satisfaction"]["role"] == "target"
    assert rows["age"]["role"] == "continuous" and rows["age"]["data_type"] == "int"
    assert rows["gender"]["role"] == "category" and rows["wifi"]["role"] == "rating"
    assert rows["submitted_at"]["role"] == "other" and rows["submitted_at"]["data_type"] == "timestamp"
