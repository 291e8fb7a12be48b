-- uses: current_figures
SELECT value AS admission_type, total_patients, total_billing, average_billing
FROM current_figures
WHERE grouped_by = 'admission_type'
