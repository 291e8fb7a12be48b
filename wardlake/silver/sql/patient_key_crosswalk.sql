-- uses: patient_sequence_keys
SELECT
    normalized_name,
    issued.patient_key AS old_key,
    reloaded.patient_key AS new_key,
    CASE
        WHEN old_key IS NULL THEN 'added'
        WHEN new_key IS NULL THEN 'absent'
        WHEN old_key = new_key THEN 'same'
        ELSE 'renumbered'
    END AS status
FROM patient_registry AS issued FULL JOIN patient_sequence_keys AS reloaded USING (normalized_name)
