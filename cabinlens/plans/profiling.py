"""Profiling jobs over the survey tables: shape, gaps, values, statistics, correlations.

Every job is one or two aggregation passes over the whole table.  The SQL
constants state the same results for an independent engine over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabinlens.operators import profile
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import SURVEY_TABLES, read_table, table_path
from cabinlens.workspace import fresh_folder

# The 18 numeric survey columns: age, distance, the 14 ratings, both delays.
NUMERIC = SURVEY.numeric
# Columns whose values are listed by the value reports.
VALUE_COLUMNS = (*SURVEY.categories, *SURVEY.ratings)
DISTINCT_VALUE_COLUMNS = ("origin", *SURVEY.categories, "age", *SURVEY.ratings, SURVEY.target)


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_train")


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the five survey and scoring tables."""
    return profile.table_shape({name: spark.read.parquet(table_path(tables_dir, name)) for name in SURVEY_TABLES})


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in SURVEY_TABLES
)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the training responses."""
    return profile.null_counts(_train(spark, tables_dir))


_STRING_COLUMNS = ("origin", *SURVEY.categories, SURVEY.target, "comment")
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {c} = ''" if c in _STRING_COLUMNS else "")
    + (f" OR isnan({c})" if c == "arrival_delay" else "")
    + f") AS BIGINT) AS missing_count FROM survey_train"
    for c in ("id", "submitted_at", "loaded_at", "origin", *SURVEY.predictors, SURVEY.target, "comment")
)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values, as text, of the categorical and rating columns."""
    return profile.distinct_values(_train(spark, tables_dir), DISTINCT_VALUE_COLUMNS)


DISTINCT_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM survey_train WHERE {c} IS NOT NULL"
    for c in DISTINCT_VALUE_COLUMNS
)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    return profile.distinct_counts(_train(spark, tables_dir))


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM survey_train"
    for c in ("id", "submitted_at", "loaded_at", "origin", *SURVEY.predictors, SURVEY.target, "comment")
)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates per column at 5% relative standard error."""
    return profile.approx_distinct_counts(_train(spark, tables_dir), rsd=0.05)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric survey column."""
    return profile.describe(_train(spark, tables_dir), NUMERIC)


def _present_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c == "arrival_delay" else f"CAST({c} AS DOUBLE)"


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({_present_sql(c)}) AS BIGINT) AS n_values, "
    f"avg({_present_sql(c)})::DOUBLE AS mean, stddev_samp({_present_sql(c)})::DOUBLE AS stddev, "
    f"min({_present_sql(c)})::DOUBLE AS min_value, max({_present_sql(c)})::DOUBLE AS max_value FROM survey_train"
    for c in NUMERIC
)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of the four categories and 14 ratings, null its own bucket."""
    return profile.value_counts(_train(spark, tables_dir), VALUE_COLUMNS)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM survey_train GROUP BY {c}"
    for c in VALUE_COLUMNS
)


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value's percentage of its column's rows, for the categories and ratings."""
    return profile.value_shares(_train(spark, tables_dir), VALUE_COLUMNS)


VALUE_SHARES_SQL = (
    "SELECT column_name, value, n, 100.0 * n / (SELECT count(*) FROM survey_train) AS pct FROM ("
    + VALUE_COUNTS_SQL
    + ")"
)


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents at each exact age, null included, without binning."""
    return profile.distribution(_train(spark, tables_dir), "age")


AGE_DISTRIBUTION_SQL = "SELECT age, CAST(count(*) AS BIGINT) AS n FROM survey_train GROUP BY age"


def delay_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint counts of departure and arrival delay on a 10-minute grid."""
    return profile.grid_density(_train(spark, tables_dir), "departure_delay", "arrival_delay", 10, "dep_bin", "arr_bin")


DELAY_DENSITY_SQL = """
SELECT CAST(10 * floor(departure_delay / 10.0) AS BIGINT) AS dep_bin,
       CAST(10 * floor(arrival_delay / 10.0) AS BIGINT) AS arr_bin,
       CAST(count(*) AS BIGINT) AS n
FROM survey_train
WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)
GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 18 numeric columns, pairwise complete."""
    return profile.correlation_matrix(_train(spark, tables_dir), NUMERIC)


def _corr_pair_sql(a: str, b: str) -> str:
    pa, pb = _present_sql(a), _present_sql(b)
    if a == b:
        r = f"CASE WHEN count({pa}) >= 2 AND var_pop({pa}) > 0 THEN 1.0 END"
        n = f"count({pa})"
    else:
        r = f"CASE WHEN regr_count({pa}, {pb}) >= 2 AND regr_sxx({pa}, {pb}) > 0 AND regr_syy({pa}, {pb}) > 0 THEN corr({pa}, {pb}) END"
        n = f"regr_count({pa}, {pb})"
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({n} AS BIGINT) AS n_pairs, ({r})::DOUBLE AS r FROM survey_train"


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_pair_sql(a, b) for a in NUMERIC for b in NUMERIC)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and role of each training column, from its schema alone."""
    return profile.column_roles(
        spark.read.parquet(table_path(tables_dir, "survey_train")), key=SURVEY.key, target=SURVEY.target, continuous=SURVEY.continuous
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` training responses by id, then submission time (a top-k, not a sort)."""
    return _train(spark, tables_dir).orderBy("id", "submitted_at").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM survey_train ORDER BY id, submitted_at LIMIT 5"


def profile_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the train and test tables: type, role, rows, gaps, distinct values.

    The profile is written as a Parquet table under the session's checkpoint
    folder and returned as read back from there.
    """
    train = profile.profile_table(read_table(spark, tables_dir, "survey_train"), "train")
    test = profile.profile_table(read_table(spark, tables_dir, "survey_test"), "test")
    out = fresh_folder(spark, tables_dir, "profile_surveys")
    train.unionByName(test).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _profile_sql(table: str, dataset: str) -> str:
    types = {
        "id": "bigint", "submitted_at": "timestamp", "loaded_at": "timestamp", "origin": "string",
        "arrival_delay": "double", SURVEY.target: "string", "comment": "string",
        **{c: "string" for c in SURVEY.categories},
        **{c: "int" for c in ("age", "flight_distance", "departure_delay", *SURVEY.ratings)},
    }
    parts = []
    for c in ("id", "submitted_at", "loaded_at", "origin", *SURVEY.predictors, SURVEY.target, "comment"):
        missing = f"{c} IS NULL" + (f" OR {c} = ''" if types[c] == "string" else "") + (f" OR isnan({c})" if types[c] == "double" else "")
        parts.append(
            f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, '{types[c]}' AS data_type, '{SURVEY.role_of(c)}' AS role, "
            f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing_count, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {table}"
        )
    return " UNION ALL ".join(parts)


PROFILE_SURVEYS_SQL = _profile_sql("survey_train", "train") + " UNION ALL " + _profile_sql("survey_test", "test")
