-- uses: current_figures
SELECT value AS admission_month, total_patients AS total_admissions, total_billing, average_billing
FROM current_figures
WHERE grouped_by = 'admission_month'
