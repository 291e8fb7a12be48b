-- uses: records_per_name
SELECT normalized_name, patient_key, false AS is_new FROM patient_registry
UNION ALL
SELECT
    normalized_name,
    printf(
        'P%05d',
        row_number() OVER (ORDER BY normalized_name) + (
            SELECT coalesce(max(try_cast(patient_key[2:] AS BIGINT)), 0)
            FROM patient_registry
            WHERE regexp_full_match(patient_key, 'P\d{1,18}')
        )
    ),
    true
FROM records_per_name ANTI JOIN patient_registry USING (normalized_name)
