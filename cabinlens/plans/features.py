"""Feature jobs: category maps, one-hot codes, scaling, assembly, PCA and the two feature presets.

Every statistic (medians, quartiles, standard deviations, category maps,
principal components) is fitted on ``survey_train`` and applied to
``survey_test`` or to the training rows themselves.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.functions.columns import label_of
from cabinlens.operators import features
from cabinlens.operators.profile import column_values
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import read_table
from cabinlens.workspace import fresh_folder

NUMERIC = SURVEY.numeric
CATEGORIES = SURVEY.categories


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "survey_train"), read_table(spark, tables_dir, "survey_test")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category-to-index maps of the four profile categories, plus the null/unseen index.

    Indices come from a fitted ``StringIndexer`` (falling frequency, ties by
    value); the counts beside them from one unpivot-and-group pass.
    """
    train = read_table(spark, tables_dir, "survey_train")
    model = StringIndexer(
        inputCols=list(CATEGORIES), outputCols=[f"{c}_index" for c in CATEGORIES], stringOrderType="frequencyDesc"
    ).fit(train)
    maps = [
        (column, value, index)
        for column, labels in zip(CATEGORIES, model.labelsArray)
        for index, value in enumerate(labels)
    ]
    maps += [(column, None, len(labels)) for column, labels in zip(CATEGORIES, model.labelsArray)]
    index = spark.createDataFrame(maps, "column_name string, value string, category_index int")
    counts = column_values(train, CATEGORIES).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return index.join(counts, ["column_name", "value"], "left").select("column_name", "value", "n", "category_index")


INDEX_CATEGORIES_SQL = """
WITH long AS (
  SELECT column_name, value FROM survey_train UNPIVOT (value FOR column_name IN (gender, customer_type, travel_type, travel_class))
), counts AS (
  SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM long GROUP BY ALL
), ranked AS (
  SELECT column_name, value, n,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS INTEGER) AS category_index
  FROM counts
)
SELECT * FROM ranked
UNION ALL
SELECT column_name, NULL, NULL, CAST(count(*) AS INTEGER) FROM counts GROUP BY column_name
"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot arrays of the four categories for each hold-out row, maps fitted on training rows."""
    train, test = _tables(spark, tables_dir)
    from pyspark.ml import Pipeline

    model = Pipeline(stages=features.category_stages(CATEGORIES)).fit(train)
    out = model.transform(test)
    return out.select("id", "submitted_at", *[features.as_array(f"{c}_vec").alias(f"{c}_vec") for c in CATEGORIES])


def _one_hot_sql() -> str:
    counts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM survey_train WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in CATEGORIES
    )
    joins, vectors = [], []
    for c in CATEGORIES:
        joins.append(
            f"LEFT JOIN ranked i_{c} ON i_{c}.column_name = '{c}' AND i_{c}.value = t.{c} "
            f"CROSS JOIN (SELECT count(*) AS k FROM ranked WHERE column_name = '{c}') k_{c}"
        )
        vectors.append(
            f"list_transform(range(k_{c}.k), lambda i: CASE WHEN i = i_{c}.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS {c}_vec"
        )
    return (
        f"WITH counts AS ({counts}), ranked AS ("
        "SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE \"binary\") - 1 AS idx "
        "FROM counts) "
        f"SELECT t.id, t.submitted_at, {', '.join(vectors)} FROM survey_test t {' '.join(joins)}"
    )


ONE_HOT_ENCODE_SQL = _one_hot_sql()


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four continuous columns, median-filled and divided by their training IQR."""
    return _scale_expand(spark, tables_dir, SURVEY.continuous, "robust")


def standard_scale_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 numeric columns, median-filled and divided by their training sample stddev."""
    return _scale_expand(spark, tables_dir, NUMERIC, "standard")


def robust_scale_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 numeric columns, median-filled and divided by their training IQR."""
    return _scale_expand(spark, tables_dir, NUMERIC, "robust")


def _scale_expand(spark: SparkSession, tables_dir: str, columns, method: str) -> DataFrame:
    train, test = _tables(spark, tables_dir)
    model = features.scale_expand_pipeline(columns, method).fit(train)
    scaled = model.transform(test.select("id", "submitted_at", *columns))
    return features.expand_vector(scaled, "expand_scaled", columns, "_scaled").select(
        "id", "submitted_at", *[f"{c}_scaled" for c in columns]
    )


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 numeric values of each training row as one array; null marks a row to set aside.

    Rows with a missing input are also written, whole, to a set-aside folder
    under the session's checkpoint folder.
    """
    train = read_table(spark, tables_dir, "survey_train")
    assembled = train.withColumn("features", features.assemble_or_null(NUMERIC))
    out = fresh_folder(spark, tables_dir, "assemble_set_aside")
    assembled.where(F.col("features").isNull()).drop("features").write.mode("overwrite").parquet(out)
    return assembled.select("id", "submitted_at", "features")


ASSEMBLE_FEATURES_SQL = f"""
SELECT id, submitted_at,
  CASE WHEN {" AND ".join(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in NUMERIC)}
       THEN [{", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC)}] END AS features
FROM survey_train
"""


def pca_project(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Complete hold-out rows projected, uncentred, on the top ``k`` components of complete training rows."""
    train, test = _tables(spark, tables_dir)
    from pyspark.ml import Pipeline

    pipeline = Pipeline(stages=[features.raw_vector_pipeline(NUMERIC, "raw_vec", "skip"), PCA(k=k, inputCol="raw_vec", outputCol="pc_vec")])
    model = pipeline.fit(train)
    return model.transform(test).select("id", "submitted_at", features.as_array("pc_vec").alias("pc"))


def robust_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The robust feature vector and numeric label of every hold-out row."""
    train, test = _tables(spark, tables_dir)
    model = features.robust_pipeline().fit(train)
    out = model.transform(test)
    return out.select("id", "submitted_at", label_of(SURVEY.target).alias("label"), features.as_array("features").alias("features"))


def pca_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten principal-component features of every hold-out row."""
    train, test = _tables(spark, tables_dir)
    model = features.pca_pipeline().fit(train)
    return model.transform(test).select("id", "submitted_at", features.as_array("features").alias("pca_features"))


def save_and_reload_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the robust feature model, save it, load it back and compare every hold-out row.

    Both models run in one projection over the hold-out table, so the
    comparison needs no join: ``same_as_before`` compares the arrays element by
    element in the same row.
    """
    train, test = _tables(spark, tables_dir)
    fitted = features.robust_pipeline().fit(train)
    path = fresh_folder(spark, tables_dir, "robust_feature_model")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = fitted.transform(test).select(*test.columns, features.as_array("features").alias("features_before"))
    after = loaded.transform(before).select(
        "id", "submitted_at", features.as_array("features").alias("features"), "features_before"
    )
    return after.select(
        "id", "submitted_at", "features", F.coalesce(F.col("features") == F.col("features_before"), F.lit(False)).alias("same_as_before")
    )
