-- uses: scd2_current_view
-- The figures of every grouping of the current rows. Amounts are whole hundred-millionths, and
-- integer division takes halves away from zero.
SELECT
    grouped_by,
    value,
    count(*) AS total_patients,
    ((200 * sum(age) + sign(sum(age)) * count(age)) // (2 * count(age))) / 100 AS average_age,
    ((sum(units) + sign(sum(units)) * 500000) // 1000000) / 100 AS total_billing,
    ((sum(units) + sign(sum(units)) * count(units) * 500000) // (count(units) * 1000000)) / 100
        AS average_billing
FROM (
    SELECT
        hospital, medical_condition, insurance_provider, admission_type,
        strftime(admission_date, '%Y-%m') AS admission_month,
        age,
        (try_cast(billing_amount AS DECIMAL(28, 8)) * 100000000)::HUGEINT AS units
    FROM scd2_current_view
)
UNPIVOT INCLUDE NULLS (
    value FOR grouped_by IN (
        hospital, medical_condition, insurance_provider, admission_type, admission_month
    )
)
GROUP BY grouped_by, value
