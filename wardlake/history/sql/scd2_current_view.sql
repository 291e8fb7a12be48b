SELECT * FROM patient_history WHERE is_current
