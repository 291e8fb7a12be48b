-- uses: patient_hash_keys, silver_keyed_admissions
SELECT *, (SELECT count(*) FROM records_per_name) - distinct_keys AS lost_patients
FROM (
    SELECT
        'hash' AS key_form, count(patient_key) AS records,
        count(DISTINCT patient_key) AS distinct_keys
    FROM patient_hash_keys
    UNION ALL
    SELECT 'sequence', count(patient_key), count(DISTINCT patient_key) FROM silver_keyed_admissions
    UNION ALL
    SELECT 'fixed_width', count(patient_key), count(DISTINCT left(patient_key, 6))
    FROM silver_keyed_admissions
)
