-- uses: named_stays
SELECT
    medical_condition,
    admission_type,
    count(*) AS stays,
    avg(nights) AS average_nights,
    quantile_cont(nights, 0.5) AS median_nights,
    quantile_cont(nights, 0.9) AS p90_nights,
    max(nights)::INTEGER AS maximum_nights,
    sum(billing_amount) / nullif(sum(nights), 0) AS billing_per_night
FROM named_stays
GROUP BY ALL
