"""Training, tuning and scoring jobs: quality floors, invariants and save/load round trips."""

from __future__ import annotations

import math

import pytest

from cabinlens.plans import training
from cabinlens.sources.tables import read_table
from cabinlens.streaming import requests as stream_requests


@pytest.mark.parametrize("job,floor", [(training.train_decision_tree, 0.75), (training.train_logistic_regression, 0.8)])
def test_single_models_clear_floor(spark, small_dir, job, floor):
    row = job(spark, small_dir).first()
    assert row["auc"] >= floor and 0 <= row["accuracy"] <= 1
    assert row["n_train"] > row["n_test"] > 0


@pytest.mark.parametrize("job", [training.train_random_forest, training.train_gbt, training.train_mlp])
def test_other_models_clear_floor_on_few_rows(spark, tiny_dir, job):
    row = job(spark, tiny_dir).first()
    assert row["auc"] >= 0.75 and 0 <= row["accuracy"] <= 1


def test_grid_search_marks_one_best(spark, tiny_dir):
    rows = training.grid_search_cv(spark, tiny_dir, folds=3).collect()
    assert len(rows) == 9 and sum(r["is_best"] for r in rows) == 1
    best = max(rows, key=lambda r: r["mean_auc"])
    assert best["is_best"] or best["mean_auc"] == next(r for r in rows if r["is_best"])["mean_auc"]
    assert [(r["reg_param"], r["elastic_net_param"]) for r in rows][:3] == [(0.001, 0.0), (0.001, 0.5), (0.001, 1.0)]


def test_fold_refit_cv(spark, small_dir):
    rows = training.fold_refit_cv(spark, small_dir).collect()
    assert len(rows) == 4 and sum(r["is_best"] for r in rows) == 1
    assert max(r["mean_auc"] for r in rows) >= 0.75


def test_presets_run_on_small_grids(spark, tiny_dir):
    robust = training.train_robust_models(
        spark,
        tiny_dir,
        grids={
            "logistic_regression": ({"maxIter": 50}, [("regParam", [0.01])], 2),
            "mlp": ({"maxIter": 20, "seed": 123}, [("hidden", [[8]])], 2),
        },
    ).collect()
    assert {r["model"] for r in robust} == {"logistic_regression", "mlp"}
    for r in robust:
        assert all(0 <= r[c] <= 1 for c in ("cv_auc", "holdout_auc", "accuracy", "precision", "recall", "f1"))
    pca = training.train_pca_models(spark, tiny_dir, grids={"decision_tree": [("maxDepth", [2, 3])]}).collect()
    assert len(pca) == 2 and sum(r["is_best"] for r in pca) == 1


def test_score_form_requests(spark, small_dir):
    out = stream_requests.score_form_requests(spark, small_dir)
    assert out.count() == out.select("request_id").distinct().count()
    assert out.where("is_valid AND prediction IS NULL").count() == 0
    assert out.where("NOT is_valid AND prediction IS NOT NULL").count() == 0
    for r in out.where("is_valid").collect():
        assert r["outcome"] == ("Satisfied" if r["prediction"] == 1.0 else "Neutral or Dissatisfied")
        assert 50 <= r["confidence_pct"] <= 100


def test_overfitting_check_on_growing_training_sets(spark, small_dir):
    rows = training.overfitting_check(spark, small_dir).collect()
    assert len(rows) == 12 and len({(r.model, r.share) for r in rows}) == 12
    sizes = {share: {r.training_rows for r in rows if r.share == share} for share in (0.1, 0.3, 1.0)}
    (small,), (middle,), (whole,) = sizes.values()
    assert whole == training.labelled(read_table(spark, small_dir, "survey_train")).count()
    assert abs(small / whole - 0.1) < 0.05 and abs(middle / whole - 0.3) < 0.05
    for r in rows:
        assert r.gap == pytest.approx(r.train_auc - r.holdout_auc)
        assert r.share < 1 or r.holdout_auc >= 0.8
