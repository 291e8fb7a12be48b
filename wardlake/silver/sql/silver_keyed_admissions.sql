-- uses: patient_sequence_keys
SELECT patient_key, named_admissions.* EXCLUDE (normalized_name)
FROM named_admissions JOIN patient_sequence_keys USING (normalized_name)
