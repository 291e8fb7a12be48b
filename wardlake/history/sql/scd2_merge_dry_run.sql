-- uses: decided_changes
SELECT change_id, patient_key, effective_start_date, action FROM decided_changes
