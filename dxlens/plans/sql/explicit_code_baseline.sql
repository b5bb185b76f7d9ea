-- Distinct literal codes per patient scored against truth; exact half-up rounding.
WITH found AS (
  SELECT member_id AS patient_id,
         unnest(regexp_extract_all(batched_events,
                                   '\b[A-Z][0-9][0-9A-Z](?:\.[0-9A-Z]{1,4})?\b')) AS code
  FROM patient_batches WHERE batched_events IS NOT NULL
), sets AS (
  SELECT patient_id, list(DISTINCT code) AS x, count(DISTINCT code) AS n_x
  FROM found GROUP BY patient_id
), truth AS (
  SELECT member_id AS patient_id,
         string_split(replace(expected_icd10_codes, ' ', ''), ',') AS e
  FROM expected_codes
), m AS (
  SELECT s.patient_id, s.n_x AS num_extracted, coalesce(len(t.e), 0) AS num_expected,
         len(list_filter(s.x, lambda c: list_contains(coalesce(t.e, []), c))) AS tp
  FROM sets s LEFT JOIN truth t ON s.patient_id = t.patient_id
), r AS (
  SELECT *, num_extracted - tp AS fp, num_expected - tp AS fn FROM m
), s AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0 ELSE (20000 * tp + (tp + fp)) // (2 * (tp + fp)) END AS p_u,
    CASE WHEN tp + fn = 0 THEN 0 ELSE (20000 * tp + (tp + fn)) // (2 * (tp + fn)) END AS r_u,
    CASE WHEN tp = 0 THEN 0
         ELSE (20000 * 2 * tp + (2 * tp + fp + fn)) // (2 * (2 * tp + fp + fn)) END AS f_u
  FROM r
), t AS (
  SELECT count(*) AS n, sum(num_extracted) AS ne, sum(num_expected) AS nx, sum(tp) AS tp,
         sum(fp) AS fp, sum(fn) AS fn, sum(p_u) AS pu, sum(r_u) AS ru, sum(f_u) AS fu,
         min(f_u) AS minf, max(f_u) AS maxf, stddev_samp(f_u / 10000.0) AS sd
  FROM s
)
SELECT 'explicit_baseline' AS experiment_id, n AS total_records,
       CAST(ne AS BIGINT) AS total_extracted_codes, CAST(nx AS BIGINT) AS total_expected_codes,
       CAST(tp AS BIGINT) AS total_true_positives, CAST(fp AS BIGINT) AS total_false_positives,
       CAST(fn AS BIGINT) AS total_false_negatives,
       CASE WHEN tp + fp = 0 THEN 0 ELSE ((20000 * tp + (tp + fp)) // (2 * (tp + fp))) / 10000.0 END
         AS micro_precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE ((20000 * tp + (tp + fn)) // (2 * (tp + fn))) / 10000.0 END
         AS micro_recall,
       CASE WHEN tp = 0 THEN 0
            ELSE ((40000 * tp + (2 * tp + fp + fn)) // (2 * (2 * tp + fp + fn))) / 10000.0 END
         AS micro_f1,
       ((2 * pu + n) // (2 * n)) / 10000.0 AS macro_precision,
       ((2 * ru + n) // (2 * n)) / 10000.0 AS macro_recall,
       ((2 * fu + n) // (2 * n)) / 10000.0 AS macro_f1,
       minf / 10000.0 AS min_f1, maxf / 10000.0 AS max_f1,
       CASE WHEN n > 1 THEN round(sd, 4) END AS stddev_f1
FROM t WHERE n > 0
