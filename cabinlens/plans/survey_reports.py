"""Reports on the labelled training responses: services, segments, delays, stations.

Each job reads ``survey_train`` from a warehouse folder, keeps rows whose
satisfaction is exactly one of the two known values and returns a small table.
The SQL constants state the same results for an independent engine over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens.functions.columns import label_of, present
from cabinlens.operators import cleaning, reports
from cabinlens.operators.snapshot import latest_per_key
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import read_table


def _labelled(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    df = read_table(spark, tables_dir, "survey_train")
    return df.select(*columns, label_of(SURVEY.target).alias("label"))


def service_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per outcome for each of the 14 services, the gap and its rank."""
    df = _labelled(spark, tables_dir, *SURVEY.ratings)
    return reports.outcome_means(df, SURVEY.ratings, "label").select(
        "service", "mean_positive", "mean_negative", "gap", "rank"
    )


SERVICE_GAP_SQL = """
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


def segment_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfied and other respondents per value of the four profile categories."""
    df = _labelled(spark, tables_dir, *SURVEY.categories)
    return reports.segment_counts(df, SURVEY.categories, "label")


SEGMENT_CROSSTAB_SQL = """
WITH labelled AS (
  SELECT gender, customer_type, travel_type, travel_class,
         CASE WHEN satisfaction = 'satisfied' THEN 1 WHEN satisfaction = 'neutral or dissatisfied' THEN 0 END AS label
  FROM survey_train
)
SELECT column_name, value,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative
FROM (SELECT * FROM labelled WHERE label IS NOT NULL)
UNPIVOT (value FOR column_name IN (gender, customer_type, travel_type, travel_class))
GROUP BY column_name, value
"""


def delay_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delays per outcome, arrival delay gaps first filled with its exact median.

    The exact median interpolates between the two middle values; Spark keeps one
    count per distinct delay value while computing it, which the minute-valued
    delays keep small.
    """
    df = _labelled(spark, tables_dir, "departure_delay", "arrival_delay", SURVEY.target)
    arrival = present("arrival_delay")
    median = df.agg(F.median(arrival).alias("m")).first()["m"]
    filled = df.withColumn("arrival_filled", F.coalesce(arrival, F.lit(median).cast("double")))
    means = reports.mean_by_outcome(
        filled.where(F.col("label").isNotNull()),
        SURVEY.target,
        {"mean_departure_delay": "departure_delay", "mean_arrival_delay": "arrival_filled"},
    )
    return means.select(F.col(SURVEY.target).alias("satisfaction"), "mean_departure_delay", "mean_arrival_delay")


DELAY_BY_OUTCOME_SQL = """
WITH m AS (
  SELECT median(arrival_delay) AS m FROM survey_train WHERE arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)
)
SELECT satisfaction,
       avg(departure_delay)::DOUBLE AS mean_departure_delay,
       avg(CASE WHEN arrival_delay IS NULL OR isnan(arrival_delay) THEN m.m ELSE arrival_delay END)::DOUBLE AS mean_arrival_delay
FROM survey_train, m
WHERE satisfaction IN ('satisfied', 'neutral or dissatisfied')
GROUP BY satisfaction
"""


def satisfaction_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfied share per departure station, null origin as its own row."""
    df = _labelled(spark, tables_dir, "origin")
    return reports.positive_share_by(df, "origin", "label").select("origin", "n", "n_positive", "share")


SATISFACTION_BY_ORIGIN_SQL = """
SELECT origin, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE satisfaction = 'satisfied') AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE satisfaction = 'satisfied') / count(*) AS share
FROM survey_train
WHERE satisfaction IN ('satisfied', 'neutral or dissatisfied')
GROUP BY origin
"""


def segment_service_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service gap within each pair of travel class and type, to see where which services matter.

    Segments are the texts as they stand, a null class included; n counts a segment's labelled rows.
    """
    segment = ["travel_class", "travel_type"]
    df = _labelled(spark, tables_dir, *segment, *SURVEY.ratings).where("label is not null")
    means = [F.avg(F.when(F.col("label") == value, F.col(c))).alias(f"{side}_{c}") for c in SURVEY.ratings for value, side in ((1.0, "positive"), (0.0, "negative"))]
    services = [F.struct(F.lit(c).alias("service"), F.col(f"positive_{c}").alias("mean_positive"), F.col(f"negative_{c}").alias("mean_negative")) for c in SURVEY.ratings]
    rows = df.groupBy(*segment).agg(F.count("*").alias("n"), *means).select(*segment, "n", F.inline(F.array(*services)))
    rows = rows.withColumn("gap", F.col("mean_positive") - F.col("mean_negative"))
    order = Window.partitionBy(*segment).orderBy(F.round("gap", 9).desc_nulls_last(), "service")
    return rows.withColumn("rank", F.row_number().over(order))


def delay_outliers_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of extreme delays among satisfied and other respondents, by fences over all rows."""
    delays = ["departure_delay", "arrival_delay"]
    df = read_table(spark, tables_dir, "survey_train").select(SURVEY.target, *delays)
    fences, _ = cleaning.fences_and_medians(df, delays, ["arrival_delay"])
    by_outcome = [
        cleaning.outlier_counts(df.where(label_of(SURVEY.target).isNotNull()), fence, SURVEY.target) for fence in fences
    ]
    return by_outcome[0].unionByName(by_outcome[1])


def station_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfaction per departure station and UTC month, against the month before, and the service that fell most.

    Each respondent's latest submission counts.  Without a row for the month before, the changes are null.
    """
    rows = read_table(spark, tables_dir, "survey_train").select("id", "submitted_at", "origin", SURVEY.target, *SURVEY.ratings)
    rows = latest_per_key(rows, "id", ["submitted_at"]).withColumn("label", label_of(SURVEY.target)).where("label is not null")
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int")), "month")
    means = F.struct(*[F.avg(c).alias(c) for c in SURVEY.ratings])
    monthly = rows.groupBy("origin", month.alias("month")).agg(F.count("*").alias("n"), F.avg("label").alias("share"), means.alias("means"))
    last = F.lag(F.struct("month", "share", "means")).over(Window.partitionBy("origin").orderBy("month"))
    monthly = monthly.withColumn("last", last).withColumn("last", F.when(F.col("last.month") == F.add_months("month", -1), F.col("last")))
    falls = []
    for c in SURVEY.ratings:
        change = F.col(f"means.{c}") - F.col(f"last.means.{c}")
        falls.append(F.struct(F.round(change, 9).alias("rounded"), F.lit(c).alias("service"), change.alias("change")))
    worst = F.array_min(F.filter(F.array(*falls), lambda fall: fall.rounded < 0))
    return monthly.withColumn("worst", worst).select(
        "origin",
        "month",
        "n",
        "share",
        (F.col("share") - F.col("last.share")).alias("share_change"),
        F.col("worst.service").alias("worst_service"),
        F.col("worst.change").alias("worst_change"),
    )


STATION_TREND_REPORT_SQL = """
WITH latest AS (
  SELECT *, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(submitted_at) / 86400) AS INTEGER)) AS DATE) AS month
  FROM survey_train QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC) = 1
), rated AS (
  SELECT origin, month, satisfaction, service, rating FROM latest
  UNPIVOT INCLUDE NULLS (rating FOR service IN (wifi, time_convenient, online_booking, gate_location, food_drink,
    online_boarding, seat_comfort, entertainment, onboard_service, leg_room, baggage, checkin, inflight_service, cleanliness))
  WHERE satisfaction IN ('satisfied', 'neutral or dissatisfied')
), means AS (
  SELECT origin, month, service, count(*) AS n, avg(CAST(satisfaction = 'satisfied' AS INTEGER)) AS share, avg(rating) AS mean
  FROM rated GROUP BY origin, month, service
), changes AS (
  SELECT cur.*, cur.share - old.share AS share_change, cur.mean - old.mean AS change
  FROM means cur LEFT JOIN means old
    ON cur.origin IS NOT DISTINCT FROM old.origin AND cur.service = old.service AND old.month = cur.month - INTERVAL 1 MONTH
)
SELECT origin, month, any_value(n) AS n, any_value(share) AS share, any_value(share_change) AS share_change,
       first(service ORDER BY round(change, 9), service) FILTER (WHERE round(change, 9) < 0) AS worst_service,
       first(change ORDER BY round(change, 9), service) FILTER (WHERE round(change, 9) < 0) AS worst_change
FROM changes GROUP BY origin, month
"""


def upload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each uploaded file's respondents differ from the training responses, per predictor.

    Categories drift by half the summed differences of their shares, numbers by the largest
    difference of the two cumulative shares.  Both sides are first reduced to one row per distinct
    value, so windows and joins grow with the variety of values and not with the rows.
    """

    def counted(table: str, *keys: str) -> DataFrame:
        values = []
        for c in SURVEY.predictors:
            text = F.col(c) if c in SURVEY.categories else F.lit("")
            number = F.lit(0.0) if c in SURVEY.categories else present(F.col(c).cast("double"))
            missing = text.isNull() | number.isNull()
            values.append(F.struct(F.lit(c).alias("predictor"), missing.alias("missing"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(number, F.lit(0.0)).alias("number")))
        rows = read_table(spark, tables_dir, table).select(*keys, F.inline(F.array(*values)))
        return rows.groupBy(*keys, "predictor", "missing", "text", "number").agg(F.count("*").alias("n"))

    def running(*keys: str) -> tuple[Column, Column]:
        whole = Window.partitionBy(*keys)
        return F.sum("n").over(whole.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)), F.sum("n").over(whole)

    value = ["predictor", "text", "number"]
    uploads = counted("upload_batches", "batch_id")
    held = uploads.where("not missing")
    upto, total = running("batch_id", "predictor")
    held = held.withColumns({"upto": upto, "total": total})
    # Values that only uploads have count as zero in training.
    known = counted("survey_train").where("not missing").select(*value, "n").unionAll(uploads.where("not missing").select(*value, F.lit(0).alias("n")))
    upto, total = running("predictor")
    known = known.groupBy(*value).agg(F.sum("n").alias("n")).withColumns({"known_upto": upto, "known_total": total}).withColumnRenamed("n", "known_n")

    n, all_n, known_n, known_all = (F.col(c) for c in ("n", "total", "known_n", "known_total"))
    # Both sides' shares add up to one, so the positive differences are half of all.
    more = F.greatest(n / all_n - known_n / known_all, F.lit(0.0))
    here = F.abs(F.col("upto") / all_n - F.col("known_upto") / known_all)
    before = F.abs((F.col("upto") - n) / all_n - (F.col("known_upto") - known_n) / known_all)
    apart = held.join(known, value).where("known_total > 0").groupBy("batch_id", "predictor").agg(F.sum(more).alias("text_drift"), F.max(F.greatest(here, before)).alias("number_drift"))
    drift = F.when(F.col("predictor").isin(*SURVEY.categories), F.col("text_drift")).otherwise(F.col("number_drift"))

    present_n = F.coalesce(F.sum(F.when(~F.col("missing"), F.col("n"))), F.lit(0))
    sizes = uploads.groupBy("batch_id", "predictor").agg(present_n.alias("n"), (1 - present_n / F.sum("n")).alias("missing_share"))
    return sizes.join(apart.select("batch_id", "predictor", drift.alias("drift")), ["batch_id", "predictor"], "left")
