"""Declared schemas of the source tables."""

from pyspark.sql import types as T

PATIENT_BATCHES = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("batch_number", T.LongType()),
    T.StructField("batched_events", T.StringType()),
    T.StructField("min_event_date", T.DateType()),
    T.StructField("max_event_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EXPECTED_CODES = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("expected_icd10_codes", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("batch_group_range", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("llm_raw_response", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("batch_group_size", T.LongType()),
    T.StructField("max_tokens", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

REQUEST_USAGE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("response_ms", T.LongType()),
])

MODEL_PRICES = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("prompt_price", T.DoubleType()),
    T.StructField("completion_price", T.DoubleType()),
])

SOURCES = {
    "patient_batches": PATIENT_BATCHES,
    "expected_codes": EXPECTED_CODES,
    "model_replies": MODEL_REPLIES,
    "experiments": EXPERIMENTS,
    "request_usage": REQUEST_USAGE,
    "model_prices": MODEL_PRICES,
}
