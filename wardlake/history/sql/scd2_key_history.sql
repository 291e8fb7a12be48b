SELECT patient_key, name, billing_amount, effective_start_date, effective_end_date, is_current
FROM patient_history
WHERE patient_key = 'P00001'
