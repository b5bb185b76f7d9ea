-- How batches and truth cover each other.
SELECT
  (SELECT count(DISTINCT member_id) FROM patient_batches) AS patients,
  (SELECT count(DISTINCT member_id) FROM patient_batches b
    WHERE NOT EXISTS (SELECT 1 FROM expected_codes t WHERE t.member_id = b.member_id))
    AS without_truth,
  (SELECT count(DISTINCT member_id) FROM expected_codes) AS truth_ids,
  (SELECT count(DISTINCT member_id) FROM expected_codes t
    WHERE NOT EXISTS (SELECT 1 FROM patient_batches b WHERE b.member_id = t.member_id))
    AS truth_without_batches,
  (SELECT count(*) FROM (SELECT member_id FROM expected_codes GROUP BY member_id
                         HAVING count(*) >= 2)) AS repeated_truth,
  (SELECT count(*) FROM expected_codes WHERE expected_icd10_codes IS NULL) AS null_code_lists
