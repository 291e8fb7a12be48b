-- uses: silver_complete_records
SELECT name, age, hospital, medical_condition, billing_amount, admission_date, discharge_date
FROM silver_complete_records
WHERE billing_amount < 0
