-- uses: silver_clean_admissions, history_records
WITH newest AS (
    SELECT patient_key, a AS record, a.*
    FROM silver_clean_admissions AS a
    JOIN patient_registry ON normalized_name = lower(trim(a.name, ' '))
    QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY admission_date DESC, a) = 1
)
SELECT
    * EXCLUDE (record),
    admission_date AS effective_start_date,
    DATE '9999-12-31' AS effective_end_date,
    true AS is_current,
    if(patient_key IN (SELECT patient_key FROM patient_history), 'new_version', 'new_key')
        AS change_type
FROM newest AS n
WHERE NOT EXISTS (
    FROM history_records AS h
    WHERE h.patient_key = n.patient_key
        AND (
            h.effective_start_date >= n.admission_date
            OR (h.is_current AND h.record IS NOT DISTINCT FROM n.record)
        )
)
