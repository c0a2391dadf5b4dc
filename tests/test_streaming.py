"""Streaming jobs finish with the same result as the batch statement of it, and resume cleanly."""

from __future__ import annotations

import json
import os

import pytest

from cabinlens.plans import survey_reports
from cabinlens.roles import SURVEY
from cabinlens.sources.tables import read_table
from cabinlens.streaming import requests as stream_requests
from cabinlens.streaming import surveys as stream_surveys
from tests.oracle import assert_same, duck


def test_stream_service_gap_equals_batch(spark, small_dir):
    assert_same(stream_surveys.stream_service_gap(spark, small_dir), duck(small_dir), stream_surveys.STREAM_SERVICE_GAP_SQL)
    assert_same(
        stream_surveys.stream_service_gap(spark, small_dir), duck(small_dir), survey_reports.SERVICE_GAP_SQL
    )


def test_stream_daily_satisfaction(spark, small_dir):
    out = stream_surveys.stream_daily_satisfaction(spark, small_dir)
    assert_same(out, duck(small_dir), stream_surveys.STREAM_DAILY_SATISFACTION_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_ingest_once_per_request(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = stream_requests.resume_request_ingest(spark, tables)
    assert_same(out, duck(tables), stream_requests.RESUME_REQUEST_INGEST_SQL)
    again = stream_requests.resume_request_ingest(spark, tables)
    assert again.count() == out.count() == out.select("request_id").distinct().count()


def test_ids_that_come_again_in_later_files(spark, small_dir, tmp_path):
    """The table arrives in three parts, a third of each again with the next one."""
    requests = read_table(spark, small_dir, "form_requests")
    tables, work = f"{tmp_path}/tables", f"{tmp_path}/work"
    for part in range(3):
        held = requests.where(f"request_id % 3 = {part} or request_id % 9 = {part * 4 % 9 - 1}")
        held.write.mode("append").parquet(f"{tables}/form_requests.parquet")
        out = stream_requests.ingest_requests(spark, tables, f"{work}/table", f"{work}/checkpoint")
        assert out.count() == out.select("request_id").distinct().count()
    assert_same(out, duck(small_dir), stream_requests.RESUME_REQUEST_INGEST_SQL)


def test_integer_fields_take_integers_only(spark, small_dir, tmp_path):
    whole = {"gender": "Male", "customer_type": "Loyal Customer", "travel_type": "Business travel", "travel_class": "Eco", "flight_distance": 300, "departure_delay": 0, "arrival_delay": 2.5}
    whole |= {name: 3 for name in SURVEY.ratings}
    # Requests made up for the test: two sound ones, then fractions where integers belong.
    payloads = [{**whole, "age": 41}, {**whole, "age": " 41 "}, {**whole, "age": 41.0}, {**whole, "age": 41, "wifi": 2.5}, {**whole, "age": "41.0"}]
    frame = spark.createDataFrame([(k, json.dumps(p)) for k, p in enumerate(payloads)], "request_id long, payload string")
    frame.selectExpr("request_id", "timestamp_seconds(0) as received_at", "payload").write.parquet(f"{tmp_path}/form_requests.parquet")
    for name in ("survey_train", "survey_test"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.request_id: (r.is_valid, r.outcome is not None) for r in stream_requests.score_form_requests(spark, str(tmp_path)).collect()}
    assert found == {k: (k < 2, k < 2) for k in range(5)}
