-- uses: patient_hash_keys(admissions_raw = stream_bronze_ingest) as keyed
SELECT *
FROM keyed
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY admission_date DESC, keyed) = 1
