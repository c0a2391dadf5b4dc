"""Feature jobs: category maps, encodings, scalings, PCA and the robust vector's layout."""

from __future__ import annotations

import numpy as np
import pytest

from cabinlens.operators import cleaning, features
from cabinlens.plans import features as jobs
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_index_categories_match_sql(spark, small_dir):
    assert_same(jobs.index_categories(spark, small_dir), duck(small_dir), jobs.INDEX_CATEGORIES_SQL)


def test_one_hot_encode_matches_sql(spark, small_dir):
    assert_same(jobs.one_hot_encode(spark, small_dir), duck(small_dir), jobs.ONE_HOT_ENCODE_SQL)


def test_assemble_features_match_sql(spark, small_dir):
    assert_same(jobs.assemble_features(spark, small_dir), duck(small_dir), jobs.ASSEMBLE_FEATURES_SQL)


def test_encoding_of_seen_unseen_and_null(spark):
    from pyspark.ml import Pipeline

    fit = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    model = Pipeline(stages=features.category_stages(["x"])).fit(fit)
    rows = model.transform(spark.createDataFrame([("b",), ("a",), ("c",), ("z",), (None,)], "x string")).collect()
    got = {r["x"]: (r["x_index"], list(r["x_vec"].toArray())) for r in rows}
    assert got["c"] == (0.0, [1.0, 0.0, 0.0]) and got["a"] == (1.0, [0.0, 1.0, 0.0]) and got["b"] == (2.0, [0.0, 0.0, 1.0])
    assert got["z"] == (3.0, [0.0, 0.0, 0.0]) and got[None] == (3.0, [0.0, 0.0, 0.0])


def test_scalers_are_not_centred(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (8.0, 5.0)], "x double, k double")
    model = features.scale_expand_pipeline(["x", "k"], "robust").fit(df)
    out = features.expand_vector(model.transform(df), "expand_scaled", ["x", "k"]).orderBy("x").collect()
    assert [r["x_scaled"] for r in out] == pytest.approx([1 / 3, 2 / 3, 4 / 3, 8 / 3])
    assert [r["k_scaled"] for r in out] == [0.0] * 4


def test_one_row_scores_as_in_a_batch(spark, small_dir):
    train = read_table(spark, small_dir, "survey_train")
    test = read_table(spark, small_dir, "survey_test")
    model = features.robust_pipeline().fit(train)
    one = test.orderBy("id", "submitted_at").limit(1)
    alone = model.transform(one).select("features").first()[0]
    key = one.select("id", "submitted_at").first()
    batch = model.transform(test).where((test.id == key[0]) & (test.submitted_at == key[1])).select("features").first()[0]
    assert alone == batch


def test_robust_features_layout(spark, small_dir):
    train = read_table(spark, small_dir, "survey_train")
    out = jobs.robust_features(spark, small_dir)
    widths = [train.select(c).where(f"{c} IS NOT NULL").distinct().count() for c in SURVEY.categories]
    row = out.where("label IS NOT NULL").orderBy("id", "submitted_at").first()
    assert len(row["features"]) == 18 + sum(widths)
    fills = cleaning.median_fills(train, list(SURVEY.numeric))
    test_row = read_table(spark, small_dir, "survey_test").where(f"id = {row['id']}").orderBy("submitted_at").first()
    for i, c in enumerate(SURVEY.ratings):
        value = test_row[c] if test_row[c] is not None else fills[c]
        assert row["features"][i] == pytest.approx(value)
    onehot = row["features"][18:]
    assert sum(onehot) <= 4 and all(v in (0.0, 1.0) for v in onehot)


def test_standard_scale_expand_matches_numpy(spark, small_dir):
    train = read_table(spark, small_dir, "survey_train")
    fills = cleaning.median_fills(train, list(SURVEY.numeric))
    filled = cleaning.impute(train.select(*SURVEY.numeric), fills).toPandas()
    sd = filled.std(ddof=1)
    out = jobs.standard_scale_expand(spark, small_dir).toPandas()
    test = cleaning.impute(read_table(spark, small_dir, "survey_test").select("id", "submitted_at", *SURVEY.numeric), fills).toPandas()
    out = out.sort_values(["id", "submitted_at"]).reset_index(drop=True)
    test = test.sort_values(["id", "submitted_at"]).reset_index(drop=True)
    for c in SURVEY.numeric:
        expected = test[c] / sd[c] if sd[c] > 0 else test[c] * 0
        assert np.allclose(out[f"{c}_scaled"], expected, rtol=1e-4), c


def test_pca_matches_numpy_up_to_sign(spark, small_dir):
    train = read_table(spark, small_dir, "survey_train").select(*SURVEY.numeric).dropna().toPandas()
    train = train[~train.isin([np.nan]).any(axis=1)].astype(float)
    cov = np.cov(train.values, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:10]]
    out = jobs.pca_project(spark, small_dir).orderBy("id", "submitted_at").limit(50).toPandas()
    test = read_table(spark, small_dir, "survey_test").select("id", "submitted_at", *SURVEY.numeric).dropna().toPandas()
    test = test[~test[list(SURVEY.numeric)].isin([np.nan]).any(axis=1)].sort_values(["id", "submitted_at"]).head(50)
    expected = test[list(SURVEY.numeric)].astype(float).values @ top
    got = np.array(out["pc"].tolist())
    assert np.allclose(np.abs(got), np.abs(expected), rtol=1e-6, atol=1e-6)


def test_pca_features_width(spark, small_dir):
    row = jobs.pca_features(spark, small_dir).first()
    assert len(row["pca_features"]) == 10


def test_saved_features_transform_as_before(spark, small_dir):
    out = jobs.save_and_reload_features(spark, small_dir)
    assert out.where("NOT same_as_before").count() == 0
    assert out.count() == read_table(spark, small_dir, "survey_test").count()


def test_pca_features_are_the_scaled_inputs_on_numpy_components(spark, tiny_dir):
    train = read_table(spark, tiny_dir, "survey_train")
    scored = features.pca_pipeline().fit(train).transform(train).select("full_vec", "numeric_vec", "numeric_scaled", "features").collect()
    full, raw, scaled, found = (np.array([row[name].toArray() for row in scored]) for name in scored[0].__fields__)
    assert np.allclose(scaled, raw / raw.std(axis=0, ddof=1))
    assert np.allclose(full[:, -raw.shape[1] :], scaled)
    values, vectors = np.linalg.eigh(np.cov(full.T))
    expected = full @ vectors[:, np.argsort(-values)[:10]]
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-6)
