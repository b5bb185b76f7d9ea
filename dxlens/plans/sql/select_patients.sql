-- Staged batches of the development patients.
SELECT member_id AS patient_id, batch_number, batched_events AS clinical_text,
       min_event_date, max_event_date,
       CAST(length(batched_events) AS BIGINT) AS text_length,
       length(batched_events) / 4.0 AS estimated_tokens
FROM patient_batches
WHERE member_id IN ('1000000001', '1000000002', '2000000001')
