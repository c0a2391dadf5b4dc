"""Jobs over saved predictions: evaluation against hold-out labels and scored-upload reports.

``stored_scores`` holds one row per (scoring run, respondent), possibly
repeated; repeats are identical, so every job first keeps one row per
(run_id, id).  A hold-out respondent's label comes from its latest
``survey_test`` submission.  Both reductions are hash aggregations with
partial aggregation, so a respondent or run holding a large share of rows is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens.functions.columns import decode_prediction, format_probabilities, label_of, round_half_up
from cabinlens.operators import evaluation, reports
from cabinlens.roles import SURVEY
from cabinlens.sources.sinks import read_csv, write_csv
from cabinlens.sources.tables import read_table
from cabinlens.workspace import fresh_folder

RUN = ["run_id", "model"]


def latest_labels(test: DataFrame) -> DataFrame:
    """(id, label) from each respondent's latest submission; label null unless exactly known.

    The label is mapped to a double before the reduction, so ``max_by`` keeps
    fixed-width buffers and plans as a hash aggregation with partial aggregation.
    Rows equal in id and submission time are copies, so ties cannot disagree.
    """
    return test.groupBy(SURVEY.key).agg(F.max_by(label_of(SURVEY.target), F.col("submitted_at")).alias("label"))


def distinct_scores(stored: DataFrame, *columns) -> DataFrame:
    """One row per (run_id, id) with the given columns (all when none); repeats of a pair are identical.

    Projecting first keeps only what a job needs through the shuffle; with
    fixed-width columns only, the reduction plans as a hash aggregation.  The
    run's model is fixed per run, so it joins the key at no cost.
    """
    if columns:
        stored = stored.select("run_id", "model", "id", *columns)
    return stored.dropDuplicates(["run_id", "model", "id"])


def labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored hold-out pairs with a known label: run_id, model, id, score, prediction, label.

    P(class 1) is taken out of the array before the per-(run, id) reduction, and
    the run's model (fixed per run) joins the key, so the reduction works on
    fixed-width values and plans as a hash aggregation.
    """
    stored = (
        read_table(spark, tables_dir, "stored_scores")
        .where(F.col("probability").isNotNull())
        .select("run_id", "model", "id", F.col("probability").getItem(1).alias("score"), "prediction")
        .dropDuplicates(["run_id", "model", "id"])
    )
    labels = latest_labels(read_table(spark, tables_dir, "survey_test")).where(F.col("label").isNotNull())
    return stored.join(labels, "id").select("run_id", "model", "id", "score", "prediction", "label")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each stored scoring run against the hold-out labels."""
    return evaluation.roc_auc(labelled_pairs(spark, tables_dir), RUN)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, tn, fp, fn of each stored scoring run."""
    return evaluation.confusion_counts(labelled_pairs(spark, tables_dir), RUN)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each stored scoring run, 0 when undefined."""
    return evaluation.metrics_from_counts(confusion_counts(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual by predicted counts of each stored scoring run, zero cells included."""
    return evaluation.confusion_matrix(confusion_counts(spark, tables_dir), RUN)


def prediction_correctness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of correct and incorrect predictions of each stored scoring run."""
    return evaluation.correctness(confusion_counts(spark, tables_dir), RUN)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fpr and tpr at every distinct score of each stored scoring run, plus the origin."""
    return evaluation.roc_curve(labelled_pairs(spark, tables_dir), RUN)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: pairs, accuracy and ROC AUC, both rounded half up to 3 places."""
    right = F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)
    runs = evaluation.roc_auc(labelled_pairs(spark, tables_dir), RUN, sums={"pairs": F.lit(1), "right": right})
    return runs.select(
        *RUN,
        F.col("pairs").alias("n"),
        round_half_up(F.col("right") / F.col("pairs"), 3).cast("double").alias("accuracy"),
        round_half_up("auc", 3).cast("double").alias("auc"),
    )


def align_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, prediction and P(class 1) of every model per labelled hold-out respondent, long form.

    Several runs of one model keep the latest scored row, then the greatest run_id.
    """
    stored = read_table(spark, tables_dir, "stored_scores").where(F.col("probability").isNotNull())
    latest = stored.groupBy("model", "id").agg(
        F.max(F.struct("scored_at", "run_id", F.col("probability").getItem(1).alias("score"), "prediction")).alias("s")
    )
    labels = latest_labels(read_table(spark, tables_dir, "survey_test")).where(F.col("label").isNotNull())
    return latest.join(labels, "id").select(
        "model", "id", "label", F.col("s.prediction").alias("prediction"), F.col("s.score").alias("score")
    )


def export_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat prediction rows with both probabilities and the known label, exported as CSV.

    The export goes under the session's checkpoint folder; the returned table is
    the CSV read back with its header and declared types.
    """
    stored = distinct_scores(
        read_table(spark, tables_dir, "stored_scores"),
        "prediction",
        F.col("probability").getItem(0).alias("prob_0"),
        F.col("probability").getItem(1).alias("prob_1"),
    )
    labels = latest_labels(read_table(spark, tables_dir, "survey_test"))
    flat = stored.join(labels, "id", "left").select("run_id", "model", "id", "prediction", "prob_0", "prob_1", "label")
    out = fresh_folder(spark, tables_dir, "export_predictions")
    write_csv(flat, out)
    return read_csv(spark, out, EXPORT_SCHEMA)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("prob_0", T.DoubleType()),
        T.StructField("prob_1", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
    ]
)


def format_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored probability vector as three-decimal strings."""
    stored = distinct_scores(read_table(spark, tables_dir, "stored_scores"))
    return stored.select("run_id", "id", format_probabilities("probability", 3).alias("probability_text"))


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class name, whole-percent confidence and high-probability flag per stored prediction.

    p is P(class 1) rounded half up to 3 places; the confidence is p or 1 - p by
    the predicted class, in whole percent, computed in decimal so halves round up.
    """
    stored = distinct_scores(
        read_table(spark, tables_dir, "stored_scores"), F.col("probability").getItem(1).alias("p1"), "prediction"
    )
    known = F.col("p1").isNotNull() & F.col("prediction").isNotNull()
    p = round_half_up(F.col("p1"), 3)
    conf = F.when(F.col("prediction") == 1.0, p).otherwise(F.lit(1) - p) * F.lit(100)
    return stored.select(
        "run_id",
        "id",
        F.when(known, p.cast("double")).alias("p"),
        F.when(known, decode_prediction("prediction")).alias("outcome"),
        F.when(known, F.round(conf, 0).cast("int")).alias("confidence_pct"),
        F.when(known, p > F.lit(0.8)).alias("high_probability"),
    )


def sample_predictions(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``n`` distinct stored predictions.

    Keys are ranked by a hash of the seed and themselves, so every row is equally
    likely and the choice does not depend on partitioning or file order.  Only the
    ``n`` keys that win fetch their rows.
    """
    stored = read_table(spark, tables_dir, "stored_scores")
    keys = stored.select("run_id", "id").distinct().orderBy(F.xxhash64(F.lit(seed), "run_id", "id"), "run_id", "id").limit(n)
    rows = stored.select("run_id", "model", "id", "probability", "prediction").join(F.broadcast(keys), ["run_id", "id"])
    return distinct_scores(rows).select("run_id", "model", "id", "probability", "prediction")


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed positive share per tenth of each run's scores, to see whether probabilities mean what they say.

    Labels come from the hold-out or, for other respondents, from uploads whose labels agree.
    Equal scores share a tenth, told by how many of the run's scores are lower.
    """
    scores = distinct_scores(read_table(spark, tables_dir, "stored_scores").where("probability is not null"), F.col("probability").getItem(1).alias("score"))
    tested = latest_labels(read_table(spark, tables_dir, "survey_test")).withColumn("tested", F.lit(True))
    label = label_of(SURVEY.target)
    uploads = read_table(spark, tables_dir, "upload_batches").groupBy("id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
    uploads = uploads.where("label = most").select("id", "label", F.lit(False).alias("tested"))
    labels = tested.unionByName(uploads).groupBy("id").agg(F.max_by("label", "tested").alias("label"))
    counts = evaluation.cumulative_counts(scores.join(labels, "id"), RUN)
    here = F.col("pos") + F.col("neg")
    decile = F.expr("int(1 + 10 * (P + N - tp - fp) div (P + N))")
    return (
        counts.groupBy(*RUN, decile.alias("decile"))
        .agg(F.sum(here).alias("n"), F.sum(F.col("score") * here).alias("total"), F.sum("pos").alias("pos"))
        .select(*RUN, "decile", "n", (F.col("total") / F.col("n")).alias("mean_score"), (F.col("pos") / F.col("n")).alias("positive_share"))
    )


def service_recovery_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded respondents predicted dissatisfied, with the services they rate below satisfied respondents' mean.

    A respondent's latest stored prediction counts.  Services come largest shortfall first.
    """
    satisfied = read_table(spark, tables_dir, "survey_train").where(F.col(SURVEY.target) == SURVEY.positive)
    means = satisfied.agg(*[F.avg(c).alias(c) for c in SURVEY.ratings]).first()
    latest = (
        read_table(spark, tables_dir, "stored_scores")
        .where("prediction is not null")
        .groupBy("id")
        .agg(F.max(F.struct("scored_at", "run_id", "prediction", F.col("probability").getItem(1).alias("prob_1"))).alias("last"))
        .where("last.prediction = 0")
    )
    short = F.array(*[F.struct((F.col(c) - F.lit(means[c]).cast("double")).alias("gap"), F.lit(c).alias("service")) for c in SURVEY.ratings])
    below = F.filter(short, lambda s: s.gap < 0)
    ranked = F.array_sort(F.transform(below, lambda s: F.struct(F.round(s.gap, 9).alias("gap"), s.service.alias("service"))))
    rows = read_table(spark, tables_dir, "upload_batches").select("batch_id", "id", *SURVEY.ratings).join(latest, "id")
    return rows.select("batch_id", "id", "last.run_id", "last.prob_1", F.transform(ranked, lambda s: s.service).alias("weak_services"))


def _scored_uploads(spark: SparkSession, tables_dir: str, with_prediction: bool) -> DataFrame:
    uploads = read_table(spark, tables_dir, "upload_batches")
    stored = distinct_scores(read_table(spark, tables_dir, "stored_scores"), "prediction").drop("model")
    if with_prediction:
        stored = stored.where(F.col("prediction").isNotNull())
    return uploads.join(stored, "id")


def join_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions attached to uploaded respondents by id, the id then dropped."""
    joined = _scored_uploads(spark, tables_dir, with_prediction=False)
    return joined.select("batch_id", "run_id", "prediction", *SURVEY.predictors)


def predicted_service_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings of uploaded respondents by predicted class, gap and rank."""
    scored = _scored_uploads(spark, tables_dir, with_prediction=True)
    return reports.outcome_means(scored, SURVEY.ratings, "prediction", positive_col="mean_1", negative_col="mean_0").select(
        "service", "mean_1", "mean_0", "gap", "rank"
    )


def predicted_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded respondents per profile category value and predicted class name, zeros included."""
    scored = _scored_uploads(spark, tables_dir, with_prediction=True)
    counts = reports.segment_counts(scored, SURVEY.categories, "prediction")
    return counts.select(
        "column_name",
        "value",
        F.inline(
            F.array(
                F.struct(decode_prediction(F.lit(1.0)).alias("predicted"), F.col("n_positive").alias("n")),
                F.struct(decode_prediction(F.lit(0.0)).alias("predicted"), F.col("n_negative").alias("n")),
            )
        ),
    )


def predicted_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure and arrival delay of uploaded respondents by predicted class, no fill."""
    scored = _scored_uploads(spark, tables_dir, with_prediction=True)
    return reports.mean_by_outcome(
        scored, "prediction", {"mean_departure_delay": "departure_delay", "mean_arrival_delay": "arrival_delay"}
    )


# SQL statements of the same results, over views named after the tables.

_PAIRS_SQL = """
WITH latest AS (
  SELECT id, arg_max(satisfaction, submitted_at) AS satisfaction FROM survey_test GROUP BY id
), labels AS (
  SELECT id, CASE WHEN satisfaction = 'satisfied' THEN 1.0 WHEN satisfaction = 'neutral or dissatisfied' THEN 0.0 END AS label
  FROM latest
), runs AS (
  SELECT DISTINCT ON (run_id, id) * FROM stored_scores
), pairs AS (
  SELECT r.run_id, r.model, r.id, r.probability[2] AS score, r.prediction, l.label
  FROM runs r JOIN labels l USING (id)
  WHERE r.probability IS NOT NULL AND l.label IS NOT NULL
)
"""

ROC_AUC_SQL = _PAIRS_SQL + """
, per_score AS (
  SELECT run_id, model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY ALL
), cum AS (
  SELECT *, sum(neg) OVER (PARTITION BY run_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below,
         sum(pos) OVER (PARTITION BY run_id) AS p, sum(neg) OVER (PARTITION BY run_id) AS n
  FROM per_score
)
SELECT run_id, model,
       CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (max(p) * max(n)) END::DOUBLE AS auc
FROM cum GROUP BY run_id, model
"""

CALIBRATION_TABLE_SQL = """
WITH tested AS (
  SELECT id, arg_max(satisfaction, submitted_at) AS satisfaction FROM survey_test GROUP BY id
), uploaded AS (
  SELECT id, min(satisfaction) AS satisfaction FROM upload_batches
  WHERE satisfaction IN ('satisfied', 'neutral or dissatisfied') AND id NOT IN (SELECT id FROM tested)
  GROUP BY id HAVING count(DISTINCT satisfaction) = 1
), labels AS (
  SELECT id, (satisfaction = 'satisfied')::INT AS label FROM (FROM tested UNION ALL FROM uploaded)
  WHERE satisfaction IN ('satisfied', 'neutral or dissatisfied')
), pairs AS (
  SELECT DISTINCT run_id, model, id, probability[2] AS score, label
  FROM stored_scores JOIN labels USING (id) WHERE probability IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score) - 1 AS lower, count(*) OVER (PARTITION BY run_id) AS m FROM pairs
)
SELECT run_id, model, (1 + 10 * lower // m)::INT AS decile, count(*) AS n, avg(score) AS mean_score, avg(label) AS positive_share
FROM ranked GROUP BY ALL
"""

SERVICE_RECOVERY_LIST_SQL = f"""
WITH last AS (
  SELECT DISTINCT ON (id) id, run_id, prediction, probability[2] AS prob_1 FROM stored_scores
  WHERE prediction IS NOT NULL ORDER BY id, scored_at DESC, run_id DESC
), means AS (
  SELECT service, avg(rating) AS usual FROM (
    UNPIVOT (SELECT {", ".join(SURVEY.ratings)} FROM survey_train WHERE satisfaction = 'satisfied')
    ON {", ".join(SURVEY.ratings)} INTO NAME service VALUE rating
  ) GROUP BY service
), uploads AS (
  SELECT row_number() OVER () AS n, * FROM upload_batches
), weak AS (
  SELECT n, list(service ORDER BY round(usual - rating, 9) DESC, service) AS services FROM (
    UNPIVOT (SELECT n, {", ".join(SURVEY.ratings)} FROM uploads) ON {", ".join(SURVEY.ratings)} INTO NAME service VALUE rating
  ) JOIN means USING (service) WHERE rating < usual GROUP BY n
)
SELECT batch_id, id, run_id, prob_1, coalesce(services, []) AS weak_services
FROM uploads JOIN last USING (id) LEFT JOIN weak USING (n) WHERE prediction = 0
"""

CONFUSION_COUNTS_SQL = _PAIRS_SQL + """
SELECT run_id, model,
  CAST(count(*) FILTER (WHERE prediction = 1 AND label = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE prediction = 0 AND label = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE prediction = 1 AND label = 0) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE prediction = 0 AND label = 1) AS BIGINT) AS fn
FROM pairs WHERE prediction IS NOT NULL GROUP BY run_id, model
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}), m AS (
  SELECT run_id, model,
    CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT run_id, model, accuracy::DOUBLE AS accuracy, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
  (CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END)::DOUBLE AS f1
FROM m
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT run_id, model, 0.0::DOUBLE AS actual, 0.0::DOUBLE AS predicted, tn AS n FROM c
UNION ALL SELECT run_id, model, 0.0, 1.0, fp FROM c
UNION ALL SELECT run_id, model, 1.0, 0.0, fn FROM c
UNION ALL SELECT run_id, model, 1.0, 1.0, tp FROM c
"""

PREDICTION_CORRECTNESS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT run_id, model, true AS correct, tp + tn AS n, ((tp + tn) / (tp + tn + fp + fn))::DOUBLE AS share FROM c
UNION ALL SELECT run_id, model, false, fp + fn, ((fp + fn) / (tp + tn + fp + fn))::DOUBLE FROM c
"""

ROC_CURVE_SQL = _PAIRS_SQL + """
, per_score AS (
  SELECT run_id, model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY run_id) AS p, sum(neg) OVER (PARTITION BY run_id) AS n
  FROM per_score WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, model, score AS threshold, (CASE WHEN n > 0 THEN fp / n END)::DOUBLE AS fpr,
       (CASE WHEN p > 0 THEN tp / p END)::DOUBLE AS tpr FROM cum
UNION ALL
SELECT run_id, model, 'Infinity'::DOUBLE, (CASE WHEN max(n) > 0 THEN 0.0 END)::DOUBLE, (CASE WHEN max(p) > 0 THEN 0.0 END)::DOUBLE
FROM cum GROUP BY run_id, model
"""

MODEL_COMPARISON_SQL = f"""
WITH a AS ({ROC_AUC_SQL}), p AS (
  {_PAIRS_SQL} SELECT run_id, model, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM pairs GROUP BY run_id, model
)
SELECT p.run_id, p.model, CAST(p.n AS BIGINT) AS n,
       round(CAST(CAST(p.accuracy AS VARCHAR) AS DECIMAL(38, 18)), 3)::DOUBLE AS accuracy,
       round(CAST(CAST(a.auc AS VARCHAR) AS DECIMAL(38, 18)), 3)::DOUBLE AS auc
FROM p JOIN a USING (run_id, model)
"""

ALIGN_MODEL_SCORES_SQL = """
WITH latest AS (
  SELECT id, arg_max(satisfaction, submitted_at) AS satisfaction FROM survey_test GROUP BY id
), labels AS (
  SELECT id, CASE WHEN satisfaction = 'satisfied' THEN 1.0 WHEN satisfaction = 'neutral or dissatisfied' THEN 0.0 END AS label
  FROM latest
), best AS (
  SELECT model, id, arg_max(probability[2], (scored_at, run_id)) AS score, arg_max(prediction, (scored_at, run_id)) AS prediction
  FROM stored_scores WHERE probability IS NOT NULL GROUP BY model, id
)
SELECT b.model, b.id, l.label::DOUBLE AS label, b.prediction, b.score
FROM best b JOIN labels l USING (id) WHERE l.label IS NOT NULL
"""

EXPORT_PREDICTIONS_SQL = """
WITH latest AS (
  SELECT id, arg_max(satisfaction, submitted_at) AS satisfaction FROM survey_test GROUP BY id
), labels AS (
  SELECT id, CASE WHEN satisfaction = 'satisfied' THEN 1.0 WHEN satisfaction = 'neutral or dissatisfied' THEN 0.0 END AS label
  FROM latest
), runs AS (SELECT DISTINCT ON (run_id, id) * FROM stored_scores)
SELECT r.run_id, r.model, r.id, r.prediction, r.probability[1] AS prob_0, r.probability[2] AS prob_1, l.label::DOUBLE AS label
FROM runs r LEFT JOIN labels l USING (id)
"""

FORMAT_PROBABILITIES_SQL = """
SELECT DISTINCT ON (run_id, id) run_id, id,
  list_transform(probability, lambda x: printf('%.3f', round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38, 18)), 3))) AS probability_text
FROM stored_scores
"""

DECODE_PREDICTIONS_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id, id) * FROM stored_scores),
d AS (
  SELECT run_id, id, prediction, round(CAST(CAST(probability[2] AS VARCHAR) AS DECIMAL(38, 18)), 3) AS p,
         probability IS NOT NULL AND prediction IS NOT NULL AND probability[2] IS NOT NULL AS known
  FROM runs
)
SELECT run_id, id,
  CASE WHEN known THEN p::DOUBLE END AS p,
  CASE WHEN known THEN (CASE WHEN prediction = 1 THEN 'Satisfied' WHEN prediction = 0 THEN 'Neutral or Dissatisfied' END) END AS outcome,
  CASE WHEN known THEN CAST(round(CASE WHEN prediction = 1 THEN p ELSE 1 - p END * 100, 0) AS INTEGER) END AS confidence_pct,
  CASE WHEN known THEN p > 0.8 END AS high_probability
FROM d
"""

_UPLOAD_JOIN_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id, id) run_id, id, prediction FROM stored_scores),
scored AS (SELECT u.*, r.run_id, r.prediction FROM upload_batches u JOIN runs r USING (id))
"""

JOIN_PREDICTIONS_SQL = _UPLOAD_JOIN_SQL + f"""
SELECT batch_id, run_id, prediction, {", ".join(SURVEY.predictors)} FROM scored
"""

PREDICTED_DELAY_SQL = _UPLOAD_JOIN_SQL + """
SELECT prediction, avg(departure_delay)::DOUBLE AS mean_departure_delay,
       avg(CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END)::DOUBLE AS mean_arrival_delay
FROM scored WHERE prediction IS NOT NULL GROUP BY prediction
"""

PREDICTED_SEGMENT_COUNTS_SQL = _UPLOAD_JOIN_SQL + """
, long AS (
  SELECT prediction, column_name, value FROM (SELECT * FROM scored WHERE prediction IS NOT NULL)
  UNPIVOT (value FOR column_name IN (gender, customer_type, travel_type, travel_class))
), counts AS (
  SELECT column_name, value, count(*) FILTER (WHERE prediction = 1) AS n1, count(*) FILTER (WHERE prediction = 0) AS n0
  FROM long GROUP BY ALL
)
SELECT column_name, value, 'Satisfied' AS predicted, CAST(n1 AS BIGINT) AS n FROM counts
UNION ALL SELECT column_name, value, 'Neutral or Dissatisfied', CAST(n0 AS BIGINT) FROM counts
"""

PREDICTED_SERVICE_GAP_SQL = _UPLOAD_JOIN_SQL + f"""
, long AS (
  SELECT prediction, service, rating FROM (SELECT * FROM scored WHERE prediction IS NOT NULL)
  UNPIVOT INCLUDE NULLS (rating FOR service IN ({", ".join(SURVEY.ratings)}))
), means AS (
  SELECT service, avg(CASE WHEN prediction = 1 THEN rating END)::DOUBLE AS mean_1,
         avg(CASE WHEN prediction = 0 THEN rating END)::DOUBLE AS mean_0
  FROM long GROUP BY service
)
SELECT service, mean_1, mean_0, mean_1 - mean_0 AS gap,
       CAST(row_number() OVER (ORDER BY mean_1 - mean_0 DESC NULLS LAST, service) AS INTEGER) AS rank
FROM means
"""

