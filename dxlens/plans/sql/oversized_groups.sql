-- Groups of any experiment above 50000 estimated tokens.
WITH rows AS (
  SELECT e.experiment_id, e.batch_group_size AS size, b.*,
         row_number() OVER (PARTITION BY e.experiment_id, b.member_id
                            ORDER BY b.batch_number ASC NULLS LAST, b.batched_events ASC) - 1 AS pos
  FROM patient_batches b JOIN experiments e ON b.ingested_at < e.created_at
), groups AS (
  SELECT experiment_id, member_id AS patient_id,
         CAST(min(batch_number) AS VARCHAR) || '-' || CAST(max(batch_number) AS VARCHAR)
           AS batch_group_range,
         count(*) AS num_batches,
         length(coalesce(string_agg(batched_events,
                 chr(10) || chr(10) || '---BATCH SEPARATOR---' || chr(10) || chr(10)
                 ORDER BY pos), '')) / 4.0 AS estimated_tokens
  FROM rows
  GROUP BY experiment_id, member_id, CASE WHEN size IS NULL THEN 0 ELSE pos // size END
)
SELECT experiment_id, patient_id, batch_group_range, num_batches, estimated_tokens
FROM groups
WHERE batch_group_range IS NOT NULL AND estimated_tokens > 50000
