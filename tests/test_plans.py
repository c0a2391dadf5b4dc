"""Plan shape: no Python in the hot path, one scan per input, filters and columns pushed to Parquet."""

from __future__ import annotations

import pytest

from cabinlens.plans import stored_scores, survey_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filters_reach_the_scan(spark, small_dir):
    plan = _plan(survey_reports.service_gap(spark, small_dir))
    assert "comment" not in plan.split("ReadSchema:")[1].split("\n")[0]
    pairs = _plan(stored_scores.labelled_pairs(spark, small_dir))
    assert "IsNotNull(probability)" in pairs
