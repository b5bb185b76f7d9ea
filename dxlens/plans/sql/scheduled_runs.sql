-- What each run over the batches delivered so far has to ask, with 8 rows per request.
WITH runs AS (
    SELECT unnest([TIMESTAMP '2026-06-10 06:00:00', TIMESTAMP '2026-06-20 06:00:00',
                   TIMESTAMP '2027-01-01 06:00:00', TIMESTAMP '2027-01-02 06:00:00']) AS run_at
), delivered AS (
    SELECT run_at, member_id, batch_number, batched_events, min_event_date, max_event_date,
           row_number() OVER (PARTITION BY run_at, member_id
                              ORDER BY batch_number NULLS LAST, batched_events NULLS LAST,
                                       min_event_date NULLS FIRST, max_event_date NULLS FIRST) - 1 AS pos
    FROM patient_batches JOIN runs ON ingested_at < run_at
), requests AS (
    SELECT DISTINCT run_at, member_id, min(batch_number) || '-' || max(batch_number) AS batches,
           min(min_event_date) AS first_date, max(max_event_date) AS last_date,
           coalesce(string_agg(batched_events, chr(10) || chr(10) || '---BATCH SEPARATOR---' || chr(10) || chr(10)
                               ORDER BY pos), '') AS content
    FROM delivered GROUP BY run_at, member_id, pos // 8
    HAVING min(batch_number) IS NOT NULL
), seen AS (
    SELECT *, min(run_at) OVER same = run_at AS is_new, lead(run_at) OVER (same ORDER BY run_at) AS seen_again
    FROM requests WINDOW same AS (PARTITION BY member_id, batches, first_date, last_date, content)
), next_runs AS (
    SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run FROM runs
)
SELECT run_at,
       (SELECT count(*) FROM seen s WHERE s.run_at = r.run_at) AS requests,
       (SELECT count(*) FROM seen s WHERE s.run_at = r.run_at AND is_new) AS sent,
       (SELECT count(*) FROM seen s WHERE s.run_at = r.run_at AND NOT is_new) AS reused,
       (SELECT count(*) FROM seen s JOIN next_runs n USING (run_at)
        WHERE n.next_run = r.run_at AND s.seen_again IS DISTINCT FROM n.next_run) AS retired,
       (SELECT coalesce(sum(length(content)), 0) / 4.0 FROM seen s WHERE s.run_at = r.run_at AND is_new) AS sent_tokens
FROM runs r
