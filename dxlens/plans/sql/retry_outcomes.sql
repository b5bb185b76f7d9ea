-- Per experiment: groups, first-try successes, retries, recoveries, unanswered.
WITH g AS (
  SELECT experiment_id, member_id, batch_group_range,
         max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS ok,
         max(CASE WHEN status = 'ok' THEN 0 ELSE 1 END) AS failed,
         max(CASE WHEN status = 'ok' AND attempt = 1 THEN 1 ELSE 0 END) AS first_ok
  FROM model_replies GROUP BY ALL
)
SELECT experiment_id, count(*) AS groups,
       count(*) FILTER (WHERE first_ok = 1) AS first_attempt_ok,
       count(*) FILTER (WHERE failed = 1) AS needed_retry,
       count(*) FILTER (WHERE failed = 1 AND ok = 1) AS recovered,
       count(*) FILTER (WHERE ok = 0) AS never_answered
FROM g GROUP BY experiment_id
