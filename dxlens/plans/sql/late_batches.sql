-- Batch rows delivered at or after an experiment ran, for patients it answered.
WITH answered AS (
  SELECT DISTINCT experiment_id, member_id FROM model_replies WHERE status = 'ok'
)
SELECT a.experiment_id, b.member_id, b.batch_number, b.ingested_at
FROM answered a
JOIN experiments e ON e.experiment_id = a.experiment_id AND e.created_at IS NOT NULL
JOIN patient_batches b ON b.member_id = a.member_id AND b.ingested_at >= e.created_at
