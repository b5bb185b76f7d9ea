-- The ok row with the highest attempt (then request id) per request group.
SELECT experiment_id, member_id, batch_group_range, request_id, attempt, requested_at,
       llm_raw_response
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, member_id, batch_group_range
                                   ORDER BY attempt DESC, request_id DESC) AS rn
      FROM model_replies WHERE status = 'ok')
WHERE rn = 1
