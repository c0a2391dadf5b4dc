"""Perceptrons fitted in blocks are as good as Spark's own, and are stock models."""

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cabinlens.operators import models, perceptron


def test_blocks_fit_as_well_as_single_rows(spark, tmp_path):
    rows = spark.range(2000).select(*[F.randn(k).alias(f"x{k}") for k in range(3)])
    label = (F.col("x0") * F.col("x1") + F.col("x2") > 0).cast("double")
    rows = rows.select(label.alias("label"), array_to_vector(F.array("x0", "x1", "x2")).alias("features")).coalesce(2).persist()
    estimator = models.classifier("mlp", layers=[3, 8, 2], maxIter=60, seed=1)
    own, stock = perceptron.fit(estimator, rows), estimator.fit(rows)
    quality = [models.auc_evaluator().evaluate(model.transform(rows)) for model in (own, stock)]
    assert quality[0] > 0.95 and quality[0] > quality[1] - 0.02
    own.write().save(f"{tmp_path}/model")
    loaded = MultilayerPerceptronClassificationModel.load(f"{tmp_path}/model")
    assert loaded.weights == own.weights and loaded.getMaxIter() == 60
