"""Outcome reports over the training responses agree with their SQL statements."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cabinlens.plans import survey_reports
from cabinlens.roles import SURVEY
from tests.oracle import assert_same, duck

CASES = [
    (survey_reports.service_gap, survey_reports.SERVICE_GAP_SQL),
    (survey_reports.segment_crosstab, survey_reports.SEGMENT_CROSSTAB_SQL),
    (survey_reports.delay_by_outcome, survey_reports.DELAY_BY_OUTCOME_SQL),
    (survey_reports.satisfaction_by_origin, survey_reports.SATISFACTION_BY_ORIGIN_SQL),
    (survey_reports.station_trend_report, survey_reports.STATION_TREND_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def test_service_gap_ranks(spark, small_dir):
    rows = survey_reports.service_gap(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 15))
    gaps = [r["gap"] for r in rows if r["gap"] is not None]
    assert gaps == sorted(gaps, reverse=True)


def test_upload_drift_equals_a_plain_count(spark, tiny_dir):
    train, uploads = (pd.read_parquet(f"{tiny_dir}/{name}.parquet") for name in ("survey_train", "upload_batches"))
    rows = survey_reports.upload_drift(spark, tiny_dir).collect()
    assert len(rows) == uploads.batch_id.nunique() * len(SURVEY.predictors)
    for row in rows:
        batch = uploads[uploads.batch_id == row.batch_id][row.predictor]
        a, b = batch.dropna(), train[row.predictor].dropna()
        assert row.n == len(a) and row.missing_share == pytest.approx(1 - len(a) / len(batch))
        if not len(a):
            assert row.drift is None
        elif row.predictor in SURVEY.categories:
            assert row.drift == pytest.approx(a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2)
        else:
            at = np.union1d(a, b)
            shares = [np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (a, b)]
            assert row.drift == pytest.approx(np.abs(shares[0] - shares[1]).max())
