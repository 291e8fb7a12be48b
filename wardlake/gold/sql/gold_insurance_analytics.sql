-- uses: current_figures
SELECT value AS insurance_provider, total_patients, total_billing, average_billing
FROM current_figures
WHERE grouped_by = 'insurance_provider'
