"""Quartile fences, outlier audits and fills: rank guarantees, edge cases, SQL agreement."""

from __future__ import annotations

import math


from cabinlens.operators import cleaning
from cabinlens.operators.repair import repair
from cabinlens.plans import cleaning as cleaning_jobs
from cabinlens.roles import ALLOWED_VALUES, NUMERIC_RANGES, SURVEY
from cabinlens.sources.tables import read_table
from tests.oracle import assert_same, duck


def _rank_ok(sorted_values, value, p, err):
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - p * n) <= err * n + 1 for r in ranks)


def _present_values(con, column):
    rows = con.sql(f"SELECT CAST({column} AS DOUBLE) FROM survey_train WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE)) ORDER BY 1").fetchall()
    return [r[0] for r in rows]


def test_iqr_bounds_rank_error(spark, small_dir):
    con = duck(small_dir)
    rows = cleaning_jobs.iqr_bounds(spark, small_dir).collect()
    assert {r["column_name"] for r in rows} == set(SURVEY.numeric)
    for r in rows:
        values = _present_values(con, r["column_name"])
        assert _rank_ok(values, r["q1"], 0.25, 0.05) and _rank_ok(values, r["q3"], 0.75, 0.05)
        assert r["lower"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])
        assert r["upper"] == r["q3"] + 1.5 * (r["q3"] - r["q1"])


def test_outlier_report_counts_its_own_fences(spark, small_dir):
    con = duck(small_dir)
    total = con.sql("SELECT count(*) FROM survey_train").fetchall()[0][0]
    for r in cleaning_jobs.outlier_report(spark, small_dir).collect():
        c = r["column_name"]
        expr = f"CAST({c} AS DOUBLE)"
        n = con.sql(
            f"SELECT count(*) FROM survey_train WHERE NOT isnan({expr}) AND ({expr} < {r['lower']} OR {expr} > {r['upper']})"
        ).fetchall()[0][0]
        assert r["outlier_count"] == n, c
        assert math.isclose(r["outlier_share"], n / total)


def test_outlier_rows_match_fences(spark, small_dir):
    rows = cleaning_jobs.outlier_rows(spark, small_dir).collect()
    assert rows, "departure delays have outliers"
    lower, upper = rows[0]["lower"], rows[0]["upper"]
    assert all(r["lower"] == lower and r["upper"] == upper for r in rows)
    con = duck(small_dir)
    n = con.sql(f"SELECT count(*) FROM survey_train WHERE departure_delay < {lower} OR departure_delay > {upper}").fetchall()[0][0]
    assert len(rows) == n


def test_impute_median_uses_one_observed_fill(spark, small_dir):
    con = duck(small_dir)
    out = cleaning_jobs.impute_median(spark, small_dir)
    assert out.count() == con.sql("SELECT count(*) FROM survey_train").fetchall()[0][0]
    raw = read_table(spark, small_dir, "survey_train")
    fills = cleaning.median_fills(raw, list(SURVEY.continuous))
    for c, m in fills.items():
        values = _present_values(con, c)
        assert _rank_ok(values, m, 0.5, 0.001), c
        assert out.where(f"{c} IS NULL OR isnan({c})").count() == 0


def test_impute_mean_matches_sql(spark, small_dir):
    assert_same(cleaning_jobs.impute_mean(spark, small_dir), duck(small_dir), cleaning_jobs.IMPUTE_MEAN_SQL)


def test_quartiles_and_fills_on_small_column(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (8,), (None,)], "x int")
    (fence,) = cleaning.iqr_fences(df, ["x"], relative_error=0.0001)
    assert (fence.q1, fence.q3, fence.lower, fence.upper) == (1.0, 4.0, -3.5, 8.5)
    assert cleaning.median_fills(df, ["x"]) == {"x": 2.0}
    assert cleaning.mean_fills(df, ["x"]) == {"x": 3.75}
    choice = cleaning.choose_imputation(df, ["x"]).first()
    assert choice["chosen"] == "median" and choice["fill_value"] == 2.0


def test_outliers_report_without_changing_rows(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (0,), (9,)], "x int")
    fences = cleaning.iqr_fences(df, ["x"])
    assert (fences[0].lower, fences[0].upper) == (0.0, 0.0)
    row = cleaning.outlier_report(df, fences).first()
    assert row["outlier_count"] == 1 and row["outlier_share"] == 0.2
    assert df.count() == 5


def test_choose_imputation_needs_two_values(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    row = cleaning.choose_imputation(df, ["x"]).first()
    assert row["stddev_before"] is None and row["chosen"] is None


def test_choose_imputation_job(spark, small_dir):
    rows = cleaning_jobs.choose_imputation(spark, small_dir).collect()
    assert {r["column_name"] for r in rows} == set(SURVEY.continuous)
    for r in rows:
        assert r["chosen"] in ("mean", "median")


def test_clean_training_table_keeps_rows(spark, small_dir):
    con = duck(small_dir)
    out = cleaning_jobs.clean_training_table(spark, small_dir)
    assert out.count() == con.sql("SELECT count(*) FROM survey_train").fetchall()[0][0]
    assert out.where("arrival_delay IS NULL OR isnan(arrival_delay)").count() == 0
    raw = read_table(spark, small_dir, "survey_train")
    untouched = [c for c in raw.columns if c != "arrival_delay"]
    assert raw.select(untouched).exceptAll(out.select(untouched)).count() == 0
    kept = raw.where("arrival_delay IS NOT NULL AND NOT isnan(arrival_delay)")
    assert kept.exceptAll(out).count() == 0


def test_audits_in_one_pass_match_separate_reports(spark, small_dir):
    from cabinlens.operators import profile

    df = read_table(spark, small_dir, "survey_train")
    fences, medians = cleaning.fences_and_medians(df, list(SURVEY.numeric), ["arrival_delay"])
    assert fences == cleaning.iqr_fences(df, list(SURVEY.numeric))
    assert medians == cleaning.median_fills(df, ["arrival_delay"])
    nulls, outliers = cleaning.audits(df, fences)
    assert sorted(nulls.collect()) == sorted(profile.null_counts(df).collect())
    assert sorted(outliers.collect()) == sorted(cleaning.outlier_report(df, fences).collect())


def test_repaired_responses_match_sql_and_stay_as_they_are(spark, small_dir):
    repaired = cleaning_jobs.repair_responses(spark, small_dir)
    assert_same(repaired, duck(small_dir), cleaning_jobs.REPAIR_RESPONSES_SQL)
    again = repair(repaired.drop("repairs"), ALLOWED_VALUES, NUMERIC_RANGES)
    assert again.where("size(repairs) > 0").isEmpty()


def test_repair_of_single_values(spark):
    rows = [("eco-PLUS ", 0.0), (" business", float("nan")), ("First", -1.0), (None, None), ("Eco", 2000.0)]
    found = repair(spark.createDataFrame(rows, "travel_class string, arrival_delay double"), {"travel_class": ALLOWED_VALUES["travel_class"]}, {"arrival_delay": (0, 2000)})
    assert [tuple(r) for r in found.collect()] == [
        ("Eco Plus", 0.0, ["travel_class"]),
        ("Business", None, ["travel_class", "arrival_delay"]),
        (None, None, ["travel_class", "arrival_delay"]),
        (None, None, []),
        ("Eco", 2000.0, []),
    ]
