-- Literal codes in each patient's joined text, numbered in order of appearance.
WITH joined AS (
  SELECT member_id AS patient_id,
         coalesce(string_agg(batched_events,
                             chr(10) || chr(10) || '---BATCH SEPARATOR---' || chr(10) || chr(10)
                             ORDER BY batch_number ASC NULLS LAST, batched_events ASC), '') AS t
  FROM patient_batches GROUP BY member_id
), found AS (
  SELECT patient_id,
         regexp_extract_all(t, '\b[A-Z][0-9][0-9A-Z](?:\.[0-9A-Z]{1,4})?\b') AS codes
  FROM joined
)
SELECT patient_id, CAST(generate_subscripts(codes, 1) - 1 AS BIGINT) AS code_index,
       unnest(codes) AS code
FROM found
