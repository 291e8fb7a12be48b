-- uses: usable_changes, scd2_current_view
WITH last_changes AS (
    SELECT * EXCLUDE (change_id)
    FROM usable_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY patient_key)
)
SELECT h.* REPLACE (
    coalesce(c.effective_start_date - 1, h.effective_end_date) AS effective_end_date,
    c.patient_key IS NULL AS is_current
)
FROM scd2_current_view AS h LEFT JOIN last_changes AS c ON h.patient_key = c.patient_key
UNION ALL BY NAME SELECT * FROM patient_history WHERE NOT is_current
UNION ALL BY NAME SELECT * FROM last_changes
UNION ALL BY NAME SELECT * FROM last_changes ANTI JOIN scd2_current_view USING (patient_key)
