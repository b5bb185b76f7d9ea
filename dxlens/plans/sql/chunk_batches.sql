-- Groups of 8 consecutive rows per patient in batch order.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id
                               ORDER BY batch_number ASC NULLS LAST, batched_events ASC) - 1 AS pos
  FROM patient_batches
)
SELECT member_id AS patient_id, CAST(pos // 8 AS BIGINT) AS chunk_index,
       min(batch_number) AS min_batch, max(batch_number) AS max_batch,
       CAST(min(batch_number) AS VARCHAR) || '-' || CAST(max(batch_number) AS VARCHAR)
         AS batch_group_range,
       min(min_event_date) AS min_date, max(max_event_date) AS max_date,
       coalesce(string_agg(batched_events,
                           chr(10) || chr(10) || '---BATCH SEPARATOR---' || chr(10) || chr(10)
                           ORDER BY pos), '') AS combined_clinical_text,
       count(*) AS num_batches
FROM ranked
GROUP BY member_id, pos // 8
