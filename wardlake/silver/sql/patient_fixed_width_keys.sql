-- uses: patient_sequence_keys
SELECT
    normalized_name,
    left(patient_key, 6) AS patient_key,
    count(*) OVER (PARTITION BY left(patient_key, 6)) AS names_sharing
FROM patient_sequence_keys
