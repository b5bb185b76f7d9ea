-- Every ground-truth row, values untouched.
SELECT member_id, expected_icd10_codes, notes FROM expected_codes
