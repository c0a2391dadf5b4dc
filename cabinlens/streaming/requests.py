"""Form requests as a stream: exactly-once typed ingestion and live scoring.

Both jobs read ``form_requests`` as a file stream with its declared schema, drop repeated
deliveries of a request id by a look at the table that they write, and parse the JSON payloads
with column expressions.  A stream that is stopped and started again goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.functions.validation import with_validity
from cabinlens.plans.scoring import decode_scores, score, served_classifier
from cabinlens.sources.requests import parse_payloads, payload_fields_sql
from cabinlens.sources.tables import stream_table
from cabinlens.streaming.once import append_available
from cabinlens.workspace import job_folder

_KEPT = ("request_id", "received_at")


def ingest_requests(spark: SparkSession, tables_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Run the typed ingestion stream up to the available input; return the table so far."""
    stream = stream_table(spark, tables_dir, "form_requests")
    return append_available(stream, table, checkpoint, *_KEPT, lambda rows: parse_payloads(rows, keep=_KEPT))


def resume_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed form requests, one row per request id, from a stream that resumes after a stop.

    The stream is started, run to the end of its input and stopped, then started
    again from its checkpoint; the second start finds nothing new, so the table
    holds each request exactly once.
    """
    base = job_folder(spark, tables_dir, "streams", "request_ingest")
    ingest_requests(spark, tables_dir, f"{base}/table", f"{base}/checkpoint")
    return ingest_requests(spark, tables_dir, f"{base}/table", f"{base}/checkpoint")


def score_form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and score streamed form requests with the served random forest.

    Valid requests get P(class 1) rounded half up to 3 places, the class it implies, its
    whole-percent confidence and a high-probability flag; invalid ones get nulls.  A request is
    scored once, by the model served when it first arrived.
    """
    feature_model, rf = served_classifier(spark, tables_dir, "random_forest")

    def scored(rows: DataFrame) -> DataFrame:
        decoded = decode_scores(score(with_validity(parse_payloads(rows, keep=_KEPT)), feature_model, rf))
        results = [F.when(F.col("is_valid"), F.col(c)).alias(c) for c in ("prediction", "outcome", "confidence_pct", "high_probability")]
        return decoded.select(*_KEPT, "is_valid", *results)

    base = job_folder(spark, tables_dir, "streams", "scored_requests")
    stream = stream_table(spark, tables_dir, "form_requests")
    return append_available(stream, f"{base}/table", f"{base}/checkpoint", *_KEPT, scored).drop("received_at")


RESUME_REQUEST_INGEST_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, payload FROM form_requests),
p AS (
  SELECT request_id, received_at, payload,
         coalesce(try(json_valid(payload)) AND try(json_type(payload)) = 'OBJECT', false) AS ok
  FROM r
)
SELECT request_id, received_at, ok AS parse_ok, {payload_fields_sql()}
FROM p
"""
