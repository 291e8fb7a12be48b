-- uses: decided_changes
WITH added AS (
    SELECT * EXCLUDE (change_id, received_at, action)
    FROM decided_changes
    WHERE action IN ('new_key', 'new_version')
)
SELECT h.* REPLACE (
    if(is_current AND first_start IS NOT NULL, first_start - 1, effective_end_date)
        AS effective_end_date,
    is_current AND first_start IS NULL AS is_current
)
FROM patient_history AS h
LEFT JOIN (
    SELECT patient_key, min(effective_start_date) AS first_start FROM added GROUP BY patient_key
) USING (patient_key)
UNION ALL BY NAME
SELECT * REPLACE (
    coalesce(lead(effective_start_date) OVER timeline - 1, DATE '9999-12-31') AS effective_end_date,
    lead(effective_start_date) OVER timeline IS NULL AS is_current
)
FROM added
WINDOW timeline AS (PARTITION BY patient_key ORDER BY effective_start_date)
