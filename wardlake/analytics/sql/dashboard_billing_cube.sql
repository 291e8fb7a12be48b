-- uses: named_admissions
SELECT
    admission_year, medical_condition, insurance_provider, admission_type,
    count(*) AS admissions,
    count(DISTINCT normalized_name) AS patients,
    ((sum(units) + 500000) // 1000000) / 100 AS total_billing,
    ((sum(units) + count(units) * 500000) // (count(units) * 1000000)) / 100 AS average_billing
FROM (
    SELECT
        *,
        year(admission_date)::INTEGER AS admission_year,
        (try_cast(billing_amount AS DECIMAL(28, 8)) * 100000000)::HUGEINT AS units
    FROM named_admissions
)
GROUP BY CUBE (admission_year, medical_condition, insurance_provider, admission_type)
HAVING admissions > 0
