-- uses: preferred_versions
SELECT * EXCLUDE (record) REPLACE (
    coalesce(lead(effective_start_date) OVER timeline - 1, DATE '9999-12-31') AS effective_end_date,
    lead(effective_start_date) OVER timeline IS NULL AS is_current
)
FROM (
    FROM preferred_versions
    QUALIFY record IS DISTINCT FROM
        lag(record) OVER (PARTITION BY patient_key ORDER BY effective_start_date)
)
WINDOW timeline AS (PARTITION BY patient_key ORDER BY effective_start_date)
