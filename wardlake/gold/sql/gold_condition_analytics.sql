-- uses: current_figures
SELECT value AS medical_condition, total_patients, average_age, total_billing, average_billing
FROM current_figures
WHERE grouped_by = 'medical_condition'
