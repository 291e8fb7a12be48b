-- uses: preferred_versions
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(first_month, last_start, INTERVAL 1 MONTH))) AS month_end
    FROM (
        SELECT
            date_trunc('month', min(effective_start_date)) AS first_month,
            max(effective_start_date) AS last_start
        FROM patient_history
    )
),
in_force AS (
    SELECT
        month_end,
        insurance_provider,
        (try_cast(billing_amount AS DECIMAL(28, 8)) * 100000000)::HUGEINT AS units
    FROM preferred_versions
    JOIN month_ends ON month_end BETWEEN effective_start_date AND effective_end_date
    QUALIFY
        effective_start_date = max(effective_start_date) OVER (PARTITION BY month_end, patient_key)
)
SELECT
    month_end,
    insurance_provider,
    count(*) AS total_patients,
    ((sum(units) + sign(sum(units)) * 500000) // 1000000) / 100 AS total_billing,
    ((sum(units) + sign(sum(units)) * count(units) * 500000) // (count(units) * 1000000)) / 100
        AS average_billing
FROM in_force
GROUP BY month_end, insurance_provider
