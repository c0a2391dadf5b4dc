"""Logistic regressions fitted together are those that Spark fits one by one."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cabinlens.operators import logistic, models


def _rows(spark):
    # The last feature never changes; fold and noise come from the id.
    rows = spark.range(3000).select((F.col("id") % 3).cast("int").alias("fold"), *[F.randn(k).alias(f"x{k}") for k in range(3)], F.rand(9).alias("draw"))
    label = (F.col("draw") < 1 / (1 + F.exp(-2 * F.col("x0") + F.col("x1") / 2 - 1))).cast("double")
    vector = array_to_vector(F.array("x0", F.col("x1") * 50, F.col("x0") + F.col("x2"), F.lit(7.0)))
    return rows.select("fold", label.alias("label"), vector.alias("features")).coalesce(2).persist()


def test_joint_fits_equal_single_ones(spark):
    rows, settings = _rows(spark), [(0.001, 0.0), (0.05, 0.5), (0.1, 1.0)]
    weights = logistic.fit_together(rows, settings, 3, 100, fold="fold")
    for left_out, setting in ((0, 0), (1, 1), (2, 2), (3, 1)):
        reg, mix = settings[setting]
        own = LogisticRegression(regParam=reg, elasticNetParam=mix, maxIter=500, tol=1e-10).fit(rows.where(F.col("fold") != left_out))
        found = np.append(own.coefficients.toArray(), own.intercept)
        assert np.allclose(weights[left_out, setting], found, atol=1e-4)


def test_search_passes_over_the_rows_a_few_times(spark, monkeypatch, tmp_path):
    rows, passes, sums = _rows(spark), [], logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda *given: passes.append(1) or sums(*given))
    estimator = models.classifier("logistic_regression", maxIter=500)
    maps = models.param_maps(estimator, [("regParam", [0.001, 0.1]), ("elasticNetParam", [0.0, 1.0])])
    tuned = models.grouped_cross_validate(estimator, maps, rows, 3)
    assert len(passes) < 30
    single = estimator.fit(rows.where("fold <> 0"), maps[0])
    folds = [models.auc_evaluator().evaluate(estimator.fit(rows.where(F.col("fold") != k), maps[0]).transform(rows.where(F.col("fold") == k))) for k in range(3)]
    assert single.numFeatures == 4 and abs(tuned.avgMetrics[0] - sum(folds) / 3) < 1e-4
    tuned.bestModel.write().save(f"{tmp_path}/model")
    loaded = LogisticRegressionModel.load(f"{tmp_path}/model")
    best = maps[max(range(4), key=lambda i: tuned.avgMetrics[i])]
    assert {loaded.getParam(p.name): v for p, v in best.items()} == {p: loaded.getOrDefault(p) for p in map(loaded.getParam, ("regParam", "elasticNetParam"))}
    assert loaded.coefficients == tuned.bestModel.coefficients


def test_rows_are_read_once_however_many_steps_a_fit_takes(spark):
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = _rows(spark).select("fold", "label", vector_to_array("features").alias("x"))
    rows = rows.mapInArrow(seen, rows.schema).select("fold", "label", array_to_vector("x").alias("features"))
    weights = logistic.fit_together(rows, [(0.001, 0.5), (0.1, 0.0)], 3, 100, fold="fold")
    assert weights.shape == (4, 2, 5) and reads.value == 3000
