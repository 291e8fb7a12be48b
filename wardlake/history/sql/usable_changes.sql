SELECT DISTINCT * EXCLUDE (received_at)
FROM patient_changes
WHERE patient_key IS NOT NULL AND effective_start_date IS NOT NULL
