"""Training and tuning jobs: single classifiers, grid searches and the two end-to-end presets.

Training rows are the labelled ``survey_train`` rows (satisfaction exactly one
of the two known values), repeats included.  Features are fitted on training
rows only; hold-out rows are transformed with the fitted model.  Fitted
features are persisted once before the iterative learners read them many
times, and released afterwards.  Fitted models are saved under the session's
checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.functions.columns import label_of, split_bucket, vector_element
from cabinlens.operators import evaluation, features, logistic, models
from cabinlens.operators.sampling import split_sides
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import read_table
from cabinlens.workspace import fresh_folder

SEED = 42

# Settings of the single-model jobs.
SINGLE_SETTINGS = {
    "logistic_regression": {"regParam": 0.001, "elasticNetParam": 1.0, "maxIter": 500},
    "decision_tree": {"maxDepth": 5, "maxBins": 32, "seed": SEED},
    "random_forest": {"numTrees": 100, "maxDepth": 12, "seed": SEED},
    "gbt": {"maxIter": 20, "maxDepth": 6, "seed": SEED},
    "mlp": {"hidden": [64, 32], "maxIter": 200, "seed": 123},
}

# Grids of the notebook preset: fixed settings, grid (outer first) and folds.
ROBUST_GRIDS = {
    "logistic_regression": ({"maxIter": 500}, [("regParam", [0.001, 0.01, 0.1]), ("elasticNetParam", [0.0, 0.5, 1.0])], 10),
    "mlp": ({"maxIter": 200, "seed": 123}, [("hidden", [[16], [32, 16], [64, 32]])], 5),
    "random_forest": ({"seed": SEED}, [("numTrees", [50, 100]), ("maxDepth", [5, 8, 12])], 10),
    "gbt": ({"seed": SEED}, [("maxIter", [10, 20]), ("maxDepth", [4, 6])], 10),
}

# One setting of each notebook grid, with which the models are compared on growing training sets.
GROWTH_SETTINGS = {
    "logistic_regression": {"maxIter": 500, "regParam": 0.001, "elasticNetParam": 0.0},
    "mlp": {"maxIter": 200, "seed": 123, "hidden": [16]},
    "random_forest": {"seed": SEED, "numTrees": 50, "maxDepth": 8},
    "gbt": {"seed": SEED, "maxIter": 10, "maxDepth": 4},
}
# Shares of the respondents to train on.
GROWTH_SHARES = (0.1, 0.3, 1.0)

# Grids of the script preset, each over 3 folds with the features refitted per fold.
PCA_GRIDS = {
    "logistic_regression": [("regParam", [0.01, 0.1]), ("elasticNetParam", [0.0, 0.5])],
    "decision_tree": [("maxDepth", [5, 10]), ("maxBins", [16, 32])],
    "random_forest": [("numTrees", [10, 20]), ("maxDepth", [5, 10])],
    "gbt": [("maxIter", [10, 20]), ("maxDepth", [5, 10])],
}


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a known label, as ``label``."""
    return df.withColumn("label", label_of(SURVEY.target)).where(F.col("label").isNotNull())


def _classifier(name: str, width: int, settings: dict):
    settings = dict(settings)
    hidden = settings.pop("hidden", None)
    if name == "mlp":
        settings["layers"] = [width, *hidden, 2]
    return models.classifier(name, **settings)


def _mlp_layers(width: int, grid: list) -> list:
    return [[width, *h, 2] for h in grid]


def train_single(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Fit robust features and one classifier on the training responses, score the hold-out.

    Returns one row: model, n_train, n_test, auc, accuracy.  The fitted
    pipeline (features and classifier) is saved.
    """
    train = labelled(read_table(spark, tables_dir, "survey_train"))
    test = labelled(read_table(spark, tables_dir, "survey_test"))
    feature_model = features.robust_pipeline().fit(train)
    frame = models.packing_frame if name == "logistic_regression" else models.training_frame
    train_x = frame(feature_model.transform(train).select("features", "label"))
    try:
        width = models.vector_width(train_x, "features")
        clf = _classifier(name, width, SINGLE_SETTINGS[name])
        clf = logistic.fit_one(clf, train_x) if name == "logistic_regression" else models.fit(clf, train_x)
        n_train = train_x.count()
    finally:
        train_x.unpersist()
    fitted = PipelineModel(stages=[feature_model, clf])
    fitted.write().overwrite().save(fresh_folder(spark, tables_dir, "models", name))
    scored = models.with_class_probabilities(fitted.transform(test).drop("prediction"))
    quality = models.holdout_quality(scored)
    return quality.select(
        F.lit(name).alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("rows").cast("bigint").alias("n_test"),
        "auc",
        "accuracy",
    )


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binomial elastic-net logistic regression (regParam 0.001, elasticNetParam 1, 500 iterations)."""
    return train_single(spark, tables_dir, "logistic_regression")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision tree (depth 5, 32 bins)."""
    return train_single(spark, tables_dir, "decision_tree")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of 100 trees of depth up to 12."""
    return train_single(spark, tables_dir, "random_forest")


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees: 20 rounds of depth up to 6."""
    return train_single(spark, tables_dir, "gbt")


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilayer perceptron with hidden layers of 64 and 32 units."""
    return train_single(spark, tables_dir, "mlp")


def _grid_rows(spark: SparkSession, cv_model, maps: list[dict], columns: list[str], model: str | None = None) -> DataFrame:
    """One row per setting with its mean AUC and the best flag (first best in grid order)."""
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, params in enumerate(maps):
        values = {p.name: v for p, v in params.items()}
        head = [model] if model is not None else []
        rows.append((*head, *[float(values[c]) for c in columns], float(metrics[i]), i == best))
    return rows


def grid_search_cv(spark: SparkSession, tables_dir: str, folds: int | None = None) -> DataFrame:
    """Logistic regression over the notebook's 3 x 3 grid, 10 folds by respondent.

    Features are fitted once on the training responses; the folds search the
    classifier settings; the best setting is refitted on all training rows and
    the tuned model is saved.
    """
    fixed, grid, default_folds = ROBUST_GRIDS["logistic_regression"]
    folds = folds or default_folds
    train = labelled(read_table(spark, tables_dir, "survey_train")).withColumn("fold", models.fold_of("id", SEED, folds))
    feature_model = features.robust_pipeline().fit(train)
    train_x = models.training_frame(feature_model.transform(train).select("features", "label", "fold"))
    try:
        lr = models.classifier("logistic_regression", **fixed)
        maps = models.param_maps(lr, grid)
        cv_model = models.grouped_cross_validate(lr, maps, train_x, folds, seed=SEED)
    finally:
        train_x.unpersist()
    cv_model.write().overwrite().save(fresh_folder(spark, tables_dir, "models", "grid_search_lr"))
    rows = _grid_rows(spark, cv_model, maps, ["regParam", "elasticNetParam"])
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_auc double, is_best boolean")


def fold_refit_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression with the PCA feature stages refitted inside each of 3 folds."""
    grid = PCA_GRIDS["logistic_regression"]
    train = labelled(read_table(spark, tables_dir, "survey_train")).withColumn("fold", models.fold_of("id", SEED, 3))
    train = models.training_frame(train.select(*SURVEY.categories, *SURVEY.continuous, *SURVEY.ratings, "label", "fold"))
    try:
        lr = models.classifier("logistic_regression")
        maps = models.param_maps(lr, grid)
        tuned = models.refitted_feature_cv(features.pca_pipeline(), {"logistic_regression": (lr, maps)}, train, 3, seed=SEED)
    finally:
        train.unpersist()
    cv_model = tuned["logistic_regression"]
    cv_model.write().overwrite().save(fresh_folder(spark, tables_dir, "models", "fold_refit_lr"))
    rows = _grid_rows(spark, cv_model, maps, ["regParam", "elasticNetParam"])
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_auc double, is_best boolean")


def train_pca_models(spark: SparkSession, tables_dir: str, grids: dict = PCA_GRIDS) -> DataFrame:
    """The script preset: four classifiers, each cross-validated with the PCA features refitted per fold.

    Returns one row per (model, setting) with its mean fold AUC and best flag;
    each tuned model (its best pipeline refitted on all rows) is saved.
    """
    train = labelled(read_table(spark, tables_dir, "survey_train")).withColumn("fold", models.fold_of("id", SEED, 3))
    train = models.training_frame(train.select(*SURVEY.categories, *SURVEY.continuous, *SURVEY.ratings, "label", "fold"))
    candidates = {}
    for name, grid in grids.items():
        clf = models.classifier(name)
        candidates[name] = (clf, models.param_maps(clf, grid))
    try:
        tuned = models.refitted_feature_cv(features.pca_pipeline(), candidates, train, 3, seed=SEED)
    finally:
        train.unpersist()
    rows = []
    for name, cv_model in tuned.items():
        cv_model.write().overwrite().save(fresh_folder(spark, tables_dir, "models", f"pca_{name}"))
        maps = candidates[name][1]
        metrics = list(cv_model.avgMetrics)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        rows += [(name, models.describe_params(m), float(metrics[i]), i == best) for i, m in enumerate(maps)]
    return spark.createDataFrame(rows, "model string, params string, mean_auc double, is_best boolean")


def train_robust_models(spark: SparkSession, tables_dir: str, grids: dict = ROBUST_GRIDS) -> DataFrame:
    """The notebook preset end to end: split, fit features, tune four classifiers, evaluate, save.

    Rows go 80/20 to train and holdout by a hash of the respondent id (seed 42)
    before anything is fitted.  Each classifier is tuned over its grid with folds
    by respondent; its best setting, refitted on all train rows, is scored on
    the holdout.
    """
    data = labelled(read_table(spark, tables_dir, "survey_train"))
    train, holdout = split_sides(data, key="id", seed=SEED, train_percent=80)
    out = fresh_folder(spark, tables_dir, "models", "robust_preset")
    feature_model = features.robust_pipeline().fit(train)
    feature_model.write().overwrite().save(f"{out}/features")
    holdout_x = feature_model.transform(holdout).select("features", "label")
    results = []
    for name, (fixed, grid, folds) in grids.items():
        train_x = models.training_frame(
            feature_model.transform(train.withColumn("fold", models.fold_of("id", SEED, folds))).select("features", "label", "fold"),
        )
        try:
            width = models.vector_width(train_x, "features")
            clf = models.classifier(name, **fixed)
            if name == "mlp":
                grid = [("layers", _mlp_layers(width, grid[0][1]))]
            maps = models.param_maps(clf, grid)
            cv_model = models.grouped_cross_validate(clf, maps, train_x, folds, seed=SEED)
        finally:
            train_x.unpersist()
        cv_model.write().overwrite().save(f"{out}/{name}")
        metrics = list(cv_model.avgMetrics)
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        scored = models.with_class_probabilities(cv_model.bestModel.transform(holdout_x).drop("prediction"))
        quality = models.holdout_quality(scored).first()
        results.append(
            (
                name,
                models.describe_params(maps[best]),
                float(metrics[best]),
                quality["auc"],
                quality["accuracy"],
                quality["precision"],
                quality["recall"],
                quality["f1"],
            )
        )
    return spark.createDataFrame(
        results,
        "model string, best_params string, cv_auc double, holdout_auc double, accuracy double, precision double, recall double, f1 double",
    )


def overfitting_check(spark: SparkSession, tables_dir: str, shares: tuple[float, ...] = GROWTH_SHARES) -> DataFrame:
    """Training and hold-out AUC of the four notebook classifiers as the share of respondents grows.

    A hash of the id draws the respondents, so smaller sets lie within larger ones and all models
    get the same.  Features are fitted anew on each set.  A wide gap means overfitting, and a
    hold-out AUC that still rises with the share means that more responses would help.
    """
    train, test = (labelled(read_table(spark, tables_dir, name)) for name in ("survey_train", "survey_test"))
    scored, sizes = [], []
    for share in shares:
        drawn = train.where(split_bucket("id", SEED, 1000) < round(1000 * share))
        feature_model = features.robust_pipeline().fit(drawn)
        drawn_x = models.training_frame(feature_model.transform(drawn).select("features", "label"))
        try:
            width = models.vector_width(drawn_x, "features")
            with ThreadPoolExecutor(models.fits_at_once(drawn_x, len(GROWTH_SETTINGS))) as pool:
                fits = pool.map(lambda name: models.fit(_classifier(name, width, GROWTH_SETTINGS[name]), drawn_x), GROWTH_SETTINGS)
                fitted = dict(zip(GROWTH_SETTINGS, fits))
            sizes.append((share, drawn_x.count()))
        finally:
            drawn_x.unpersist()
        for side, rows in (("train", drawn), ("holdout", test)):
            inputs = feature_model.transform(rows).select("features", "label")
            for name, model in fitted.items():
                score = vector_element("probability", 1).alias("score")
                scored.append(model.transform(inputs).select(F.lit(name).alias("model"), F.lit(share).alias("share"), F.lit(side).alias("side"), score, "label"))
    auc = evaluation.roc_auc(reduce(DataFrame.unionAll, scored), ["model", "share", "side"])
    sides = [F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"{side}_auc") for side in ("train", "holdout")]
    found = auc.groupBy("model", "share").agg(*sides).join(F.broadcast(spark.createDataFrame(sizes, "share double, training_rows long")), "share")
    return found.select("model", "share", "training_rows", "train_auc", "holdout_auc", (F.col("train_auc") - F.col("holdout_auc")).alias("gap"))
