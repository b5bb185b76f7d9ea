-- Ground truth as typed.
SELECT member_id AS patient_id, expected_icd10_codes AS expected_codes, notes AS condition_notes
FROM expected_codes
