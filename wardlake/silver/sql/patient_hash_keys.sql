-- uses: named_admissions
SELECT sha256(normalized_name) AS patient_key, * EXCLUDE (normalized_name) FROM named_admissions
