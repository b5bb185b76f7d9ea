-- One group per patient; texts joined in batch order (NULL numbers last, ties by text).
SELECT member_id AS patient_id,
       min(batch_number) AS min_batch, max(batch_number) AS max_batch,
       CAST(min(batch_number) AS VARCHAR) || '-' || CAST(max(batch_number) AS VARCHAR)
         AS batch_group_range,
       min(min_event_date) AS min_date, max(max_event_date) AS max_date,
       coalesce(string_agg(batched_events,
                           chr(10) || chr(10) || '---BATCH SEPARATOR---' || chr(10) || chr(10)
                           ORDER BY batch_number ASC NULLS LAST, batched_events ASC), '')
         AS combined_clinical_text,
       count(*) AS num_batches
FROM patient_batches
GROUP BY member_id
