"""Evaluation of stored scoring runs and scored-upload reports agree with their SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabinlens.operators import evaluation
from cabinlens.plans import stored_scores as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
    (jobs.confusion_counts, jobs.CONFUSION_COUNTS_SQL),
    (jobs.classification_metrics, jobs.CLASSIFICATION_METRICS_SQL),
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.prediction_correctness, jobs.PREDICTION_CORRECTNESS_SQL),
    (jobs.roc_curve, jobs.ROC_CURVE_SQL),
    (jobs.model_comparison, jobs.MODEL_COMPARISON_SQL),
    (jobs.align_model_scores, jobs.ALIGN_MODEL_SCORES_SQL),
    (jobs.export_predictions, jobs.EXPORT_PREDICTIONS_SQL),
    (jobs.format_probabilities_job, jobs.FORMAT_PROBABILITIES_SQL),
    (jobs.decode_predictions, jobs.DECODE_PREDICTIONS_SQL),
    (jobs.join_predictions, jobs.JOIN_PREDICTIONS_SQL),
    (jobs.predicted_delay, jobs.PREDICTED_DELAY_SQL),
    (jobs.predicted_segment_counts, jobs.PREDICTED_SEGMENT_COUNTS_SQL),
    (jobs.predicted_service_gap, jobs.PREDICTED_SERVICE_GAP_SQL),
    (jobs.calibration_table, jobs.CALIBRATION_TABLE_SQL),
    (jobs.service_recovery_list, jobs.SERVICE_RECOVERY_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql)


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "g string, score double, label double, prediction double")


def test_auc_counts_ties_half(spark):
    pairs = _pairs(spark, [("a", 0.1, 0.0, 0.0), ("a", 0.5, 0.0, 1.0), ("a", 0.5, 1.0, 1.0), ("a", 0.9, 1.0, 1.0)])
    assert evaluation.roc_auc(pairs, ["g"]).first()["auc"] == 0.875


def test_auc_does_not_depend_on_the_ranges(spark):
    rows = [("a", (i * 37 % 101) / 100.0, float(i % 3 == 0), 0.0) for i in range(300)]
    pairs = _pairs(spark, rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = []
        for ranges in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            found.append(evaluation.roc_auc(pairs, ["g"]).first()["auc"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    one, many = found
    assert abs(one - many) < 1e-12


def test_auc_null_for_one_class(spark):
    pairs = _pairs(spark, [("a", 0.2, 1.0, 1.0), ("a", 0.4, 1.0, 1.0)])
    assert evaluation.roc_auc(pairs, ["g"]).first()["auc"] is None


def test_roc_curve_ends_at_one_one(spark):
    pairs = _pairs(spark, [("a", 0.1, 0.0, 0.0), ("a", 0.5, 0.0, 1.0), ("a", 0.5, 1.0, 1.0), ("a", 0.9, 1.0, 1.0)])
    pts = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in evaluation.roc_curve(pairs, ["g"]).collect())
    assert pts == [(0.1, 1.0, 1.0), (0.5, 0.5, 1.0), (0.9, 0.0, 0.5), (float("inf"), 0.0, 0.0)]


def test_metrics_zero_without_positive_predictions(spark):
    pairs = _pairs(spark, [("a", 0.1, 1.0, 0.0), ("a", 0.2, 0.0, 0.0)])
    row = evaluation.metrics_from_counts(evaluation.confusion_counts(pairs, ["g"])).first()
    assert (row["precision"], row["recall"], row["f1"], row["accuracy"]) == (0.0, 0.0, 0.0, 0.5)


def test_sample_is_stable_across_partitionings(spark, small_dir):
    first = [tuple(r) for r in jobs.sample_predictions(spark, small_dir).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = [tuple(r) for r in jobs.sample_predictions(spark, small_dir).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(first) == 10 and len({(r[0], r[2]) for r in first}) == 10
    assert sorted(first, key=str) == sorted(second, key=str)


def test_decode_rounds_half_up(spark):
    from cabinlens.functions.columns import format_fixed, round_half_up

    df = spark.createDataFrame([(0.0625,), (0.2565,), (None,)], "x double")
    got = [r[0] for r in df.select(format_fixed("x", 3)).collect()]
    assert got == ["0.063", "0.257", None]
    assert [r[0] for r in df.select(round_half_up("x", 3).cast("double")).collect()] == [0.063, 0.257, None]


def test_running_sums_spread_piled_up_scores(spark):
    """All scores lie close to 0 or 1, and still no range holds much more than its share."""
    n = 40_000
    score = "if(id % 2 = 0, id * 1e-12, 1 - id * 1e-12)"
    pairs = spark.range(n).selectExpr(f"{score} as score", "cast(id % 3 = 0 as double) as label", "'run' as run")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = evaluation.cumulative_counts(pairs, ["run"]).withColumn("range", F.spark_partition_id())
        sizes = [r["count"] for r in found.groupBy("range").count().collect()]
        auc = evaluation.roc_auc(pairs, ["run"]).first().auc
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == n and len(sizes) >= 4 and max(sizes) < n / 2
    rows = sorted((r.score, r.label) for r in pairs.collect())
    below = wins = 0
    for _, label in rows:
        wins += below * label
        below += 1 - label
    assert abs(auc - wins / (below * (n - below))) < 1e-12


def test_auc_of_many_ranges_and_null_groups_writes_nothing(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    rows = [(group, place, k % 90 / 90, float(k * 7 % 11 > k % 90 / 10)) for k in range(900) for group, place in (("a", 1), ("a", 2), (None, 1))]
    pairs = spark.createDataFrame(rows, "g string, k int, score double, label double")
    wins = [(x > y) + (x == y) / 2 for _, _, x, one in rows[::3] if one for _, _, y, other in rows[::3] if not other]
    found = evaluation.roc_auc(pairs, ["g", "k"], sums={"n": F.lit(1)}).collect()
    assert {(r.g, r.k, r.n) for r in found} == {("a", 1, 900), ("a", 2, 900), (None, 1, 900)}
    assert all(r.auc == pytest.approx(sum(wins) / len(wins)) for r in found)
