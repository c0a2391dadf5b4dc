"""Running survey reports over responses that arrive as a stream.

Both jobs keep small aggregates in the stream's checkpointed state (two rows
for the service gap, one row per calendar day for the daily counts), publish
the complete aggregate each batch, and finish the report on that small
snapshot.  Stopping and restarting resumes from the checkpoint; the final
report equals the batch report over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.functions.columns import label_of
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import stream_table
from cabinlens.streaming.runner import latest_batch, publish_batches, run_available
from cabinlens.workspace import job_folder

_DAY_MICROS = 86_400_000_000
_LATENESS_MICROS = 48 * 3_600_000_000


def stream_service_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service-gap report, kept current as training responses stream in."""
    stream = stream_table(spark, tables_dir, "survey_train").withColumn("label", label_of(SURVEY.target))
    sums = stream.where(F.col("label").isNotNull()).groupBy("label").agg(
        *[agg for c in SURVEY.ratings for agg in (F.sum(c).alias(f"{c}__sum"), F.count(c).alias(f"{c}__n"))]
    )
    base = job_folder(spark, tables_dir, "streams", "service_gap")
    run_available(sums.writeStream.outputMode("complete").foreachBatch(publish_batches(f"{base}/state")), f"{base}/checkpoint")
    schema = "label double, " + ", ".join(f"{c}__sum bigint, {c}__n bigint" for c in SURVEY.ratings)
    snapshot = latest_batch(spark, f"{base}/state", schema)
    # Expand each outcome's sums back into its mean per service, then rank as the batch report does.
    means = snapshot.select("label", *[(F.col(f"{c}__sum") / F.col(f"{c}__n")).alias(c) for c in SURVEY.ratings])
    return _gap_from_means(means)


def _gap_from_means(means: DataFrame) -> DataFrame:
    """Service-gap rows from one row of per-service means per outcome."""
    long = means.select(
        "label",
        F.inline(F.array(*[F.struct(F.lit(c).alias("service"), F.col(c).cast("double").alias("mean")) for c in SURVEY.ratings])),
    )
    wide = long.groupBy("service").agg(
        F.max(F.when(F.col("label") == 1.0, F.col("mean"))).alias("mean_positive"),
        F.max(F.when(F.col("label") == 0.0, F.col("mean"))).alias("mean_negative"),
    )
    names = means.sparkSession.createDataFrame([(c,) for c in SURVEY.ratings], "service string")
    from pyspark.sql import Window

    rows = names.join(wide, "service", "left").withColumn("gap", F.col("mean_positive") - F.col("mean_negative"))
    order = Window.orderBy(F.col("gap").desc_nulls_last(), F.col("service").asc())
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "service", "mean_positive", "mean_negative", "gap", "rank"
    )


def stream_daily_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counted and satisfied responses by UTC submission day, from a stream.

    A row counts only when its label is known and it was loaded at most 48 hours
    after its day ended; the rule reads the row alone, so arrival order never
    changes the result.  Days come from epoch microseconds, independent of the
    session time zone.
    """
    stream = stream_table(spark, tables_dir, "survey_train").withColumn("label", label_of(SURVEY.target))
    day_number = F.floor(F.unix_micros("submitted_at") / F.lit(_DAY_MICROS)).cast("bigint")
    deadline = (day_number + 1) * F.lit(_DAY_MICROS) + F.lit(_LATENESS_MICROS)
    counted = stream.where(F.col("label").isNotNull() & (F.unix_micros("loaded_at") <= deadline)).withColumn("day_number", day_number)
    daily = counted.groupBy("day_number").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).cast("bigint").alias("n_positive")
    )
    base = job_folder(spark, tables_dir, "streams", "daily_satisfaction")
    run_available(daily.writeStream.outputMode("complete").foreachBatch(publish_batches(f"{base}/state")), f"{base}/checkpoint")
    snapshot = latest_batch(spark, f"{base}/state", "day_number bigint, n bigint, n_positive bigint")
    return snapshot.select(
        F.date_from_unix_date(F.col("day_number").cast("int")).alias("day"),
        "n",
        "n_positive",
        (F.col("n_positive") / F.col("n")).alias("share"),
    )


STREAM_DAILY_SATISFACTION_SQL = """
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE satisfaction = 'satisfied') AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE satisfaction = 'satisfied') / count(*) AS share
FROM survey_train
WHERE satisfaction IN ('satisfied', 'neutral or dissatisfied')
  AND epoch_us(loaded_at) <= (floor(epoch_us(submitted_at) / 86400000000) + 1) * 86400000000 + 48 * 3600000000
GROUP BY 1
"""

STREAM_SERVICE_GAP_SQL = """
WITH labelled AS (
  SELECT *, CASE WHEN satisfaction = 'satisfied' THEN 1 WHEN satisfaction = 'neutral or dissatisfied' THEN 0 END AS label
  FROM survey_train
), long AS (
  SELECT label, service, rating FROM labelled
  UNPIVOT INCLUDE NULLS (rating FOR service IN (wifi, time_convenient, online_booking, gate_location, food_drink,
    online_boarding, seat_comfort, entertainment, onboard_service, leg_room, baggage, checkin, inflight_service, cleanliness))
  WHERE label IS NOT NULL
), means AS (
  SELECT service,
         avg(CASE WHEN label = 1 THEN rating END)::DOUBLE AS mean_positive,
         avg(CASE WHEN label = 0 THEN rating END)::DOUBLE AS mean_negative
  FROM long GROUP BY service
)
SELECT service, mean_positive, mean_negative, mean_positive - mean_negative AS gap,
       CAST(row_number() OVER (ORDER BY mean_positive - mean_negative DESC NULLS LAST, service) AS INTEGER) AS rank
FROM means
"""
