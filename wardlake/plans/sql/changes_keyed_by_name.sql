-- uses: patient_sequence_keys
SELECT c.* REPLACE (k.patient_key AS patient_key)
FROM patient_changes AS c
LEFT JOIN patient_sequence_keys AS k ON k.normalized_name = lower(trim(c.name, ' '))
