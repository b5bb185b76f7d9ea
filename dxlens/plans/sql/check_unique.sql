-- Truth ids on two or more rows.
SELECT member_id, count(*) AS row_count, count(DISTINCT expected_icd10_codes) AS distinct_code_lists
FROM expected_codes GROUP BY member_id HAVING count(*) >= 2
