"""Cleaning jobs: quartile fences, outlier audits, gap fills and the cleaned export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.operators import cleaning
from cabinlens.operators.repair import repair
from cabinlens.operators.snapshot import latest_per_key
from cabinlens.roles import ALLOWED_VALUES, NUMERIC_RANGES, PREDICTORS, SURVEY
from cabinlens.sources.schemas import SURVEY_SCHEMA
from cabinlens.sources.sinks import read_csv, write_csv
from cabinlens.sources.tables import read_table
from cabinlens.workspace import fresh_folder

NUMERIC = SURVEY.numeric
FILLED = SURVEY.continuous  # age, flight_distance, departure_delay, arrival_delay
# The texts that each text column may hold.
_TEXTS = {**ALLOWED_VALUES, SURVEY.target: (SURVEY.positive, SURVEY.negative)}


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_train")


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles (rank error 5%) and 1.5 IQR fences of the 18 numeric columns."""
    df = _train(spark, tables_dir)
    return cleaning.fences_frame(df, cleaning.iqr_fences(df, NUMERIC))


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences, outlier count and outlier share of all rows for the 18 numeric columns."""
    df = _train(spark, tables_dir)
    return cleaning.outlier_report(df, cleaning.iqr_fences(df, NUMERIC))


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training responses whose departure delay lies strictly outside its fences."""
    df = _train(spark, tables_dir)
    (fence,) = cleaning.iqr_fences(df, ["departure_delay"])
    return cleaning.outlier_rows(df.select("id", "submitted_at", "departure_delay"), fence)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, distance and delays as doubles, gaps filled with each column's median."""
    df = _train(spark, tables_dir)
    fills = cleaning.median_fills(df, FILLED)
    return cleaning.impute(df.select("id", "submitted_at", *FILLED), fills)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, distance and delays as doubles, gaps filled with each column's exact mean."""
    df = _train(spark, tables_dir)
    fills = cleaning.mean_fills(df, FILLED)
    return cleaning.impute(df.select("id", "submitted_at", *FILLED), fills)


IMPUTE_MEAN_SQL = """
WITH m AS (
  SELECT avg(age)::DOUBLE AS age, avg(flight_distance)::DOUBLE AS flight_distance,
         avg(departure_delay)::DOUBLE AS departure_delay,
         avg(CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END)::DOUBLE AS arrival_delay
  FROM survey_train
)
SELECT t.id, t.submitted_at,
       coalesce(t.age::DOUBLE, m.age) AS age,
       coalesce(t.flight_distance::DOUBLE, m.flight_distance) AS flight_distance,
       coalesce(t.departure_delay::DOUBLE, m.departure_delay) AS departure_delay,
       CASE WHEN t.arrival_delay IS NULL OR isnan(t.arrival_delay) THEN m.arrival_delay ELSE t.arrival_delay END AS arrival_delay
FROM survey_train t, m
"""


def choose_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean or median fill per continuous column, whichever moves the sample stddev least.

    The chosen fills are applied and the filled table is written under the
    session's checkpoint folder; the choice report is returned.
    """
    df = _train(spark, tables_dir)
    report = cleaning.choose_imputation(df, FILLED)
    choices = {r["column_name"]: r["fill_value"] for r in report.collect() if r["chosen"] is not None}
    out = fresh_folder(spark, tables_dir, "chosen_fills")
    cleaning.impute(df, choices).write.mode("overwrite").parquet(out)
    return report


def clean_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit gaps and outliers, fill arrival delay with its median, export as CSV.

    The null audit and outlier audit are written beside the export as Parquet
    tables; they report and never change rows.  Every input row is kept.  The
    returned table is the export read back with the declared schema.
    """
    df = _train(spark, tables_dir)
    out = fresh_folder(spark, tables_dir, "clean_training_table")
    # Three scans in all: quartiles and the median together, both audits together, the export.
    fences, medians = cleaning.fences_and_medians(df, NUMERIC, ["arrival_delay"])
    null_audit, outlier_audit = cleaning.audits(df, fences)
    null_audit.write.mode("overwrite").parquet(f"{out}/null_audit")
    outlier_audit.write.mode("overwrite").parquet(f"{out}/outlier_audit")
    fill = medians["arrival_delay"]
    cleaned = df.withColumn("arrival_delay", cleaning.filled("arrival_delay", fill)) if fill is not None else df
    write_csv(cleaned, f"{out}/cleaned")
    return read_csv(spark, f"{out}/cleaned", SURVEY_SCHEMA)


def repair_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both survey tables as one, repaired and written: the latest response of each respondent.

    Spelling variants of the listed texts become those texts, other texts and impossible numbers
    become null, and ``repairs`` names the columns that changed.
    """
    sides = [
        latest_per_key(read_table(spark, tables_dir, f"survey_{side}"), "id", ["submitted_at"]).select(F.lit(side).alias("dataset"), "*")
        for side in ("train", "test")
    ]
    out = fresh_folder(spark, tables_dir, "repaired_responses")
    repaired = repair(sides[0].unionByName(sides[1]), _TEXTS, NUMERIC_RANGES)
    repaired.write.parquet(out)
    return spark.read.schema(repaired.schema).parquet(out)


_REPAIRED = {
    name: f"CASE translate(lower({name}), ' -', '') " + " ".join(f"WHEN '{text.lower().replace(' ', '')}' THEN '{text}'" for text in texts) + " END"
    for name, texts in _TEXTS.items()
} | {name: f"CASE WHEN NOT isnan({name}::DOUBLE) AND {name} BETWEEN {low} AND {high} THEN {name} END" for name, (low, high) in NUMERIC_RANGES.items()}
_REPAIRED_ORDER = [*PREDICTORS, SURVEY.target]

REPAIR_RESPONSES_SQL = f"""
WITH latest AS (
  SELECT 'train' AS dataset, * FROM survey_train QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC) = 1
  UNION ALL
  SELECT 'test' AS dataset, * FROM survey_test QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC) = 1
)
SELECT dataset, id, submitted_at, loaded_at, origin, comment,
  {", ".join(f"{_REPAIRED[name]} AS {name}" for name in _REPAIRED_ORDER)},
  list_filter([{", ".join(f"CASE WHEN {name} IS DISTINCT FROM ({_REPAIRED[name]}) THEN '{name}' END" for name in _REPAIRED_ORDER)}],
    lambda name: name IS NOT NULL) AS repairs
FROM latest
"""
