-- Current 8-row groups of exp_chunk8_large over all batches with no ok reply.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id
                               ORDER BY batch_number ASC NULLS LAST, batched_events ASC) - 1 AS pos
  FROM patient_batches
), groups AS (
  SELECT member_id,
         CAST(min(batch_number) AS VARCHAR) || '-' || CAST(max(batch_number) AS VARCHAR)
           AS batch_group_range,
         count(*) AS num_batches
  FROM ranked GROUP BY member_id, pos // 8
)
SELECT 'exp_chunk8_large' AS experiment_id, g.member_id, g.batch_group_range, g.num_batches
FROM groups g
WHERE g.batch_group_range IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM model_replies r
                  WHERE r.experiment_id = 'exp_chunk8_large' AND r.status = 'ok'
                    AND r.member_id = g.member_id AND r.batch_group_range = g.batch_group_range)
