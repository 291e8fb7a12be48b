-- uses: usable_changes, preferred_versions
WITH winners AS (
    SELECT * EXCLUDE (record)
    FROM preferred_versions
    SEMI JOIN usable_changes AS same_key USING (patient_key)
    ANTI JOIN usable_changes AS same_start USING (patient_key, effective_start_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id)
    FROM usable_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY patient_key, effective_start_date)
)
SELECT * FROM patient_history ANTI JOIN usable_changes USING (patient_key)
UNION ALL BY NAME
SELECT * REPLACE (
    coalesce(lead(effective_start_date) OVER timeline - 1, DATE '9999-12-31') AS effective_end_date,
    lead(effective_start_date) OVER timeline IS NULL AS is_current
)
FROM winners
WINDOW timeline AS (PARTITION BY patient_key ORDER BY effective_start_date)
