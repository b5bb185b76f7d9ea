-- Every batch row, values untouched.
SELECT member_id, batch_number, batched_events, min_event_date, max_event_date, ingested_at
FROM patient_batches
