"""Hand-checked cases of values that are easy to get wrong."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cabinlens.operators import models, profile
from cabinlens.plans import profiling, survey_reports
from cabinlens.workspace import job_folder


def test_instants_that_share_a_local_time_are_distinct(spark):
    frame = spark.createDataFrame([(1762061400,), (1762065000,)], "s long").select(F.timestamp_seconds("s").alias("at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert profile.distinct_counts(frame).first().distinct_count == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_correlation_of_many_columns_and_constant_fractions(spark):
    names = [f"c{k}" for k in range(40)]
    rows = [[float(n * k % 7) if k < 39 else (0.1 if n < 10 else None) for k in range(40)] for n in range(20)]
    found = {(r.col_a, r.col_b): (r.n_pairs, r.r) for r in profile.correlation_matrix(spark.createDataFrame(rows, [f"{c}" for c in names]), names).collect()}
    assert found["c1", "c39"] == (10, None) and found["c39", "c39"] == (10, None)
    assert found["c1", "c2"][0] == 20 and found["c1", "c8"][1] is not None


def test_correlation_of_two_hundred_columns_with_gaps(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(1e6, 1, (400, 200)) + draw.normal(0, 1, (400, 1))
    x[draw.random(x.shape) < 0.1] = np.nan
    names = [f"c{k}" for k in range(200)]
    frame = spark.createDataFrame(pd.DataFrame(x, columns=names)).repartition(3)
    found = {(r.col_a, r.col_b): (r.n_pairs, r.r) for r in profile.correlation_matrix(frame, names).collect()}
    assert len(found) == 200 * 200
    expected = pd.DataFrame(x, columns=names).corr()
    for a, b in (("c0", "c1"), ("c150", "c199"), ("c7", "c3"), ("c5", "c5")):
        assert abs(found[a, b][1] - expected.loc[a, b]) < 1e-9
        assert found[a, b][0] == int((~np.isnan(x[:, int(a[1:])]) & ~np.isnan(x[:, int(b[1:])])).sum())


def test_distinct_values_of_every_type(spark):
    long = "x" * 100
    rows = "(1, true, -0.0D, 'a', 1.50, 'LONG1'), (1, false, 0.0D, 'A', 1.5, 'LONG2'), (2, null, double('NaN'), '', 2, 'LONG1'), (null, true, double('NaN'), null, null, null)"
    frame = spark.sql(f"select * from values {rows.replace('LONG', long)} as t(i, b, d, s, m, l)").selectExpr("*", "date '2020-01-01' as day", "cast(null as int) as none")
    found = {r.column_name: r.distinct_count for r in profile.distinct_counts(frame).collect()}
    assert found == {"i": 2, "b": 2, "d": 2, "s": 3, "m": 2, "l": 2, "day": 1, "none": 0}


def test_shape_and_roles_come_from_the_file(spark, tiny_dir, tmp_path):
    for name in profiling.SURVEY_TABLES:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").withColumn("extra", F.lit(1)).write.parquet(f"{tmp_path}/{name}.parquet")
    width = len(spark.read.parquet(f"{tiny_dir}/survey_train.parquet").columns) + 1
    assert profiling.column_roles(spark, str(tmp_path)).count() == width
    assert {r.column_count for r in profiling.table_shape(spark, str(tmp_path)).where("table_name = 'survey_train'").collect()} == {width}


def test_job_folders_do_not_hang_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = job_folder(spark, "s3a://bucket/tables", "x")
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, "s3a://bucket/tables", "x") == before


def test_training_input_keeps_rows_and_spreads_large_ones(spark):
    frame = models.training_frame(spark.range(2_000_000).selectExpr("id", "rand(1) as x", "rand(2) as y").coalesce(1))
    assert frame.count() == 2_000_000 and frame.rdd.getNumPartitions() > 1
    frame.unpersist()
    small = models.training_frame(spark.range(10_000).repartition(8))
    assert small.count() == 10_000 and small.rdd.getNumPartitions() <= 2
    small.unpersist()


def test_large_training_input_has_partitions_by_cores(spark, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_PARTITION", "100k")
    frame = models.training_frame(spark.range(1_000_000).selectExpr("id", "rand(1) as x", "rand(2) as y"))
    cores = spark.sparkContext.defaultParallelism
    assert frame.count() == 1_000_000 and cores <= frame.rdd.getNumPartitions() <= 2 * cores
    assert models.fits_at_once(frame, 16) == 2
    frame.unpersist()
    assert models.fits_at_once(spark.range(10).coalesce(1), 16) == min(16, 2 * cores)


def test_segment_gaps_and_delay_outliers(spark, small_dir):
    rows = survey_reports.segment_service_gap(spark, small_dir).collect()
    train = spark.read.parquet(f"{small_dir}/survey_train.parquet").where("satisfaction in ('satisfied', 'neutral or dissatisfied')")
    assert len(rows) == 14 * train.select("travel_class", "travel_type").distinct().count()
    assert sum(r.n for r in rows) == 14 * train.count()
    assert all(r.gap is None or abs(r.gap - (r.mean_positive - r.mean_negative)) < 1e-12 for r in rows)
    for row in survey_reports.delay_outliers_by_outcome(spark, small_dir).collect():
        own = train.where(F.col("satisfaction") == row.satisfaction)
        value = F.col(row.column_name)
        assert row.row_count == own.count()
        assert row.outlier_count == own.where(~F.isnan(value.cast("double")) & ((value < row.lower) | (value > row.upper))).count() > 0
