-- Staged truth: spaces removed, split on commas keeping empty pieces.
SELECT member_id AS patient_id, expected_icd10_codes AS expected_codes, notes AS condition_notes,
       string_split(replace(expected_icd10_codes, ' ', ''), ',') AS expected_codes_array,
       CAST(len(string_split(replace(expected_icd10_codes, ' ', ''), ',')) AS BIGINT)
         AS num_expected_codes
FROM expected_codes
