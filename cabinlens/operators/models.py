"""Classifiers, parameter grids, grouped cross-validation and hold-out quality.

Training and tuning use Spark ML's distributed learners.  Folds are assigned
by a hash of the respondent id, so all rows of one respondent fall in one fold
and the folds do not change with partitioning or row order.  AUC during tuning
is exact (no score binning) and counts tied scores half.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cabinlens.functions.columns import split_bucket, vector_element
from cabinlens.operators import evaluation, forest, logistic, perceptron

CLASSIFIERS = {
    "logistic_regression": LogisticRegression,
    "decision_tree": DecisionTreeClassifier,
    "random_forest": RandomForestClassifier,
    "gbt": GBTClassifier,
    "mlp": MultilayerPerceptronClassifier,
}

# Fixed settings of each classifier before any grid is applied.
BASE_SETTINGS: dict[str, dict[str, Any]] = {
    "logistic_regression": {"family": "binomial"},
    # Tree learners: node ids cached between levels instead of recomputed from the root.
    "decision_tree": {"cacheNodeIds": True},
    "random_forest": {"cacheNodeIds": True},
    "gbt": {"cacheNodeIds": True},
    "mlp": {},
}

#: Shuffled bytes of training rows in one partition, at least about so many.
TRAINING_PARTITION = "4m"
#: Partitions of large training tables per core of the cluster.
PARTITIONS_PER_CORE = 2


def training_frame(df: DataFrame) -> DataFrame:
    """Persist model input in even partitions of :data:`TRAINING_PARTITION` or more.

    Iterative learners pass over their input once per iteration, and every pass starts a task per
    partition.  Sized by bytes, a small table stays in one or two partitions, whatever the number
    of cores.  A large one gets :data:`PARTITIONS_PER_CORE` and no more: in every pass each
    partition ships statistics as large as the model, such as those of all open nodes of a forest.
    The persisted copy, filled here, spares re-reading the source.
    """
    settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TRAINING_PARTITION,
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
    }
    most = PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        frame = df.hint("rebalance", most).persist(StorageLevel.MEMORY_AND_DISK)
        frame.count()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return frame


def packing_frame(df: DataFrame) -> DataFrame:
    """Model input for learners that pack its rows once and then read only those: a large table as it is.

    A table in fewer parts than there are cores becomes a :func:`training_frame`.
    """
    return df if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism else training_frame(df)


def classifier(name: str, features: str = "features", label: str = "label", **params) -> Estimator:
    """A Spark ML classifier by name, reading ``features`` and ``label``."""
    settings = {**BASE_SETTINGS[name], **params}
    return CLASSIFIERS[name](featuresCol=features, labelCol=label, **settings)


def vector_width(df: DataFrame, column: str) -> int:
    """Width of an assembled vector column, from its ML metadata (no job)."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    return len(df.select(column).first()[0])


def param_maps(estimator: Estimator, grid: Sequence[tuple[str, Sequence[Any]]]) -> list[dict]:
    """The Cartesian grid as param maps, the first named parameter outermost."""
    maps: list[dict] = [{}]
    for name, values in grid:
        param = estimator.getParam(name)
        maps = [{**m, param: v} for m in maps for v in values]
    return maps


def describe_params(params: dict) -> str:
    """'name=value, ...' of a param map, in grid order."""
    return ", ".join(f"{p.name}={v}" for p, v in params.items())


def fold_of(key: str | Column, seed: int, folds: int) -> Column:
    """Fold number in [0, folds) from the key alone; a salt keeps folds apart from the split."""
    return split_bucket(key, seed * 1000003 + 7, folds)


def auc_evaluator(label: str = "label", probability: str = "probability") -> BinaryClassificationEvaluator:
    """Exact ROC AUC of P(class 1): every distinct score is a threshold (numBins=0)."""
    return BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label, metricName="areaUnderROC", numBins=0)


def fit(estimator: Estimator, data: DataFrame, params: dict | None = None) -> Model:
    """The estimator's model with these settings; perceptrons are fitted in blocks of rows."""
    estimator = estimator.copy(params or {})
    return perceptron.fit(estimator, data) if isinstance(estimator, MultilayerPerceptronClassifier) else estimator.fit(data)


def fits_at_once(data: DataFrame, most: int) -> int:
    """How many fits over ``data`` to run side by side: many on few partitions, two once one fills the cluster.

    Every running fit keeps its own copy of its input, so more would only push each other out of memory.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    return max(1, min(most, max(2, PARTITIONS_PER_CORE * cores // max(1, data.rdd.getNumPartitions()))))


def cross_validator(
    estimator: Estimator,
    maps: list[dict],
    folds: int,
    fold_col: str = "fold",
    seed: int = 42,
    parallelism: int = 4,
    label: str = "label",
) -> CrossValidator:
    """Grid search over ``maps`` with precomputed folds; the best setting is refitted on all rows."""
    return CrossValidator(
        estimator=estimator,
        estimatorParamMaps=maps,
        evaluator=auc_evaluator(label),
        numFolds=folds,
        foldCol=fold_col,
        seed=seed,
        parallelism=parallelism,
    )


def grouped_cross_validate(
    estimator: Estimator,
    maps: list[dict],
    data: DataFrame,
    folds: int,
    fold_col: str = "fold",
    seed: int = 42,
    parallelism: int = 16,
    label: str = "label",
) -> CrossValidatorModel:
    """Grid search with precomputed folds, every (fold, setting) fit running concurrently.

    Spark's ``CrossValidator`` runs the settings of one fold in parallel but the
    folds one after another; on small inputs each fit is mostly job scheduling,
    so here all fold-and-setting fits share one pool (of :func:`fits_at_once`).  The result is a stock
    ``CrossValidatorModel`` (mean AUC per setting, best setting refitted on all
    rows) that saves and loads as usual.  Logistic regressions are all fitted in
    the same passes over the rows (:mod:`cabinlens.operators.logistic`), and so are forests
    that differ in size and depth (:mod:`cabinlens.operators.forest`).
    """
    from concurrent.futures import ThreadPoolExecutor

    cv = cross_validator(estimator, maps, folds, fold_col=fold_col, seed=seed, parallelism=parallelism, label=label)
    if isinstance(estimator, LogisticRegression):
        return tuned_model(cv, *_logistic_search(estimator, maps, data, folds, fold_col, label))
    if isinstance(estimator, RandomForestClassifier) and {p.name for params in maps for p in params} <= {"numTrees", "maxDepth"} and max(estimator.copy(params).getMaxDepth() for params in maps) <= forest.DEEPEST:
        return tuned_model(cv, *_forest_search(estimator, maps, data, folds, fold_col, label))

    evaluator = auc_evaluator(label)
    f = F.col(fold_col)

    def run(task: tuple[int, int]) -> tuple[int, int, float]:
        k, m = task
        model = fit(estimator, data.where(f != k), maps[m])
        return k, m, evaluator.evaluate(model.transform(data.where(f == k)))

    tasks = [(k, m) for k in range(folds) for m in range(len(maps))]
    with ThreadPoolExecutor(fits_at_once(data, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    metrics = [0.0] * len(maps)
    for _, m, value in results:
        metrics[m] += value / folds
    best = max(range(len(maps)), key=lambda i: (metrics[i], -i))
    return tuned_model(cv, fit(estimator, data, maps[best]), metrics)


def _logistic_search(estimator: LogisticRegression, maps: list[dict], data: DataFrame, folds: int, fold: str, label: str) -> tuple[Model, list[float]]:
    """The best setting's model of all rows, and each setting's mean AUC over the folds."""
    tried = [estimator.copy(params) for params in maps]
    settings = [(one.getRegParam(), one.getElasticNetParam()) for one in tried]
    rows = logistic.packed(data, estimator.getFeaturesCol(), label, fold)
    try:
        weights = logistic.fit_packed(rows, settings, folds, estimator.getMaxIter())
        metrics = [0.0] * len(maps)
        for row in evaluation.roc_auc(logistic.held_out_scores(rows, weights[:-1]), ["setting", "fold"]).collect():
            metrics[row["setting"]] += (row["auc"] or 0.0) / folds
    finally:
        rows.unpersist()
    best = max(range(len(maps)), key=lambda i: (metrics[i], -i))
    return logistic.spark_model(tried[best], weights[-1, best], data.sparkSession), metrics


def _forest_search(estimator: RandomForestClassifier, maps: list[dict], data: DataFrame, folds: int, fold: str, label: str) -> tuple[Model, list[float]]:
    """The same for random forests."""
    tried = [estimator.copy(params) for params in maps]
    settings = [(one.getNumTrees(), one.getMaxDepth()) for one in tried]
    bins, seed = estimator.getMaxBins(), estimator.getSeed()
    blocks, borders = forest.packed(data, bins, seed, estimator.getFeaturesCol(), label, fold)
    try:
        found = forest.grow(blocks, borders, bins, [*range(folds), -1], *map(max, zip(*settings)), seed)
        metrics = [0.0] * len(maps)
        for row in evaluation.roc_auc(forest.held_out_scores(blocks, found, settings), ["setting", "fold"]).collect():
            metrics[row["setting"]] += (row["auc"] or 0.0) / folds
    finally:
        blocks.unpersist()
    best = max(range(len(maps)), key=lambda i: (metrics[i], -i))
    return forest.spark_model(tried[best], found, data.sparkSession), metrics


def tuned_model(cv: CrossValidator, best: Model, metrics: list[float]) -> CrossValidatorModel:
    """The result of a search as a model that saves and loads with the search's settings."""
    model = CrossValidatorModel(best, metrics)
    for param in cv.params:
        if cv.isDefined(param) and model.hasParam(param.name):
            model.set(model.getParam(param.name), cv.getOrDefault(param))
    return model


def refitted_feature_cv(
    feature_pipeline,
    candidates: dict[str, tuple[Estimator, list[dict]]],
    data: DataFrame,
    folds: int,
    fold_col: str = "fold",
    seed: int = 42,
    parallelism: int = 16,
    label: str = "label",
    features: str = "features",
) -> dict[str, CrossValidatorModel]:
    """Cross-validate several classifiers with the feature stages refitted inside each fold.

    The feature stages depend on the fold's training rows only, never on the
    classifier, so each fold fits them once and every classifier setting of that
    fold reuses the transformed rows; all (classifier, setting, fold) fits then
    share one pool.  Each classifier's best setting is refitted, features
    included, on all rows and returned as a ``CrossValidatorModel`` over the
    whole pipeline.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline

    f = F.col(fold_col)
    prepared = []
    for k in range(folds):
        fitted = feature_pipeline.fit(data.where(f != k))
        train_k = fitted.transform(data.where(f != k)).select(features, label).persist(StorageLevel.MEMORY_AND_DISK)
        valid_k = fitted.transform(data.where(f == k)).select(features, label).persist(StorageLevel.MEMORY_AND_DISK)
        prepared.append((train_k, valid_k))
    evaluator = auc_evaluator(label)

    def run(task: tuple[str, int, int]) -> tuple[str, int, float]:
        name, m, k = task
        estimator, maps = candidates[name]
        train_k, valid_k = prepared[k]
        model = estimator.fit(train_k, maps[m])
        return name, m, evaluator.evaluate(model.transform(valid_k))

    tasks = [(name, m, k) for name, (_, maps) in candidates.items() for m in range(len(maps)) for k in range(folds)]
    try:
        with ThreadPoolExecutor(fits_at_once(data, parallelism)) as pool:
            results = list(pool.map(run, tasks))
    finally:
        for train_k, valid_k in prepared:
            train_k.unpersist()
            valid_k.unpersist()
    tuned = {}
    for name, (estimator, maps) in candidates.items():
        metrics = [0.0] * len(maps)
        for n, m, value in results:
            if n == name:
                metrics[m] += value / folds
        best = max(range(len(maps)), key=lambda i: (metrics[i], -i))
        pipeline = Pipeline(stages=[*feature_pipeline.getStages(), estimator])
        best_model = pipeline.fit(data, maps[best])
        cv = cross_validator(pipeline, maps, folds, fold_col=fold_col, seed=seed, parallelism=parallelism, label=label)
        tuned[name] = tuned_model(cv, best_model, metrics)
    return tuned


def with_class_probabilities(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """Add prob_0, prob_1 and a prediction of 1.0 exactly when prob_1 > 0.5."""
    p1 = vector_element(probability, 1)
    return scored.withColumns(
        {
            "prob_0": vector_element(probability, 0),
            "prob_1": p1,
            "prediction": F.when(p1 > 0.5, F.lit(1.0)).when(p1.isNotNull(), F.lit(0.0)),
        }
    )


def holdout_quality(scored: DataFrame, group: Sequence[str] = (), label: str = "label") -> DataFrame:
    """Rows, exact AUC of P(class 1), accuracy, precision, recall and F1 per group.

    ``scored`` needs prob_1, prediction and label columns; rows without a label
    are ignored.
    """
    group = list(group)
    pairs = scored.where(F.col(label).isNotNull()).select(
        *group, F.col("prob_1").alias("score"), "prediction", F.col(label).alias("label")
    )
    p, y = F.col("prediction"), F.col("label")
    cells = {"true_pos": (p == 1.0) & (y == 1.0), "true_neg": (p == 0.0) & (y == 0.0), "false_pos": (p == 1.0) & (y == 0.0), "false_neg": (p == 0.0) & (y == 1.0)}
    found = evaluation.roc_auc(pairs, group, sums={name: F.when(cell, 1).otherwise(0) for name, cell in cells.items()})
    counts = found.withColumnsRenamed(dict(zip(cells, ("tp", "tn", "fp", "fn"))))
    counts = counts.withColumn("rows", F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
    return evaluation.metrics_from_counts(counts).select(*group, "rows", "accuracy", "precision", "recall", "f1", "auc")
