-- Batches delivered more than once; NULL text counts as one distinct value.
SELECT member_id, batch_number, count(*) AS row_count,
       CAST(count(DISTINCT batched_events)
            + max(CASE WHEN batched_events IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_texts,
       CASE WHEN count(DISTINCT batched_events)
                 + max(CASE WHEN batched_events IS NULL THEN 1 ELSE 0 END) = 1
            THEN 'copies' ELSE 'conflict' END AS kind,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM patient_batches WHERE batch_number IS NOT NULL
GROUP BY member_id, batch_number HAVING count(*) >= 2
