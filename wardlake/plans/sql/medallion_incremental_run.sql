-- uses: scd2_detect_changes(patient_registry = patient_stable_keys) as news
SELECT h.* REPLACE (
    if(h.is_current AND n.patient_key IS NOT NULL, n.effective_start_date - 1, h.effective_end_date)
        AS effective_end_date,
    h.is_current AND n.patient_key IS NULL AS is_current
)
FROM patient_history AS h LEFT JOIN news AS n ON h.patient_key = n.patient_key
UNION ALL BY NAME
SELECT * EXCLUDE (change_type) FROM news
