-- 200-character previews with '...' always appended.
SELECT member_id AS patient_id, batch_number, left(batched_events, 200) || '...' AS preview,
       min_event_date, max_event_date, CAST(length(batched_events) AS BIGINT) AS text_length
FROM patient_batches
