-- uses: preferred_versions
SELECT * EXCLUDE (record)
FROM preferred_versions
WHERE DATE '2023-12-31' BETWEEN effective_start_date AND effective_end_date
QUALIFY effective_start_date = max(effective_start_date) OVER (PARTITION BY patient_key)
