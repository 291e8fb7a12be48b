-- uses: silver_keyed_admissions
SELECT patient_key, name, age, hospital, admission_date
FROM silver_keyed_admissions
ORDER BY ALL
LIMIT 20
