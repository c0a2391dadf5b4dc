"""Declared schemas of the survey, scoring and request tables.

Tables are read with these schemas rather than inferred ones, so a read never
costs an extra pass and a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

from cabinlens.roles import RATINGS


def _predictor_fields() -> list[T.StructField]:
    return [
        T.StructField("gender", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("travel_type", T.StringType()),
        T.StructField("travel_class", T.StringType()),
        T.StructField("flight_distance", T.IntegerType()),
        *[T.StructField(name, T.IntegerType()) for name in RATINGS],
        T.StructField("departure_delay", T.IntegerType()),
        T.StructField("arrival_delay", T.DoubleType()),
    ]


PREDICTOR_SCHEMA = T.StructType(_predictor_fields())

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        *_predictor_fields(),
        T.StructField("satisfaction", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("id", T.LongType()),
        *_predictor_fields(),
        T.StructField("satisfaction", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STORED_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "survey_train": SURVEY_SCHEMA,
    "survey_test": SURVEY_SCHEMA,
    "upload_batches": UPLOAD_SCHEMA,
    "form_requests": REQUEST_SCHEMA,
    "stored_scores": STORED_SCORES_SCHEMA,
}
