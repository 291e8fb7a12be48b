-- uses: silver_clean_admissions
SELECT a.*, q3 + 3 * (q3 - q1) AS upper_fence
FROM silver_clean_admissions AS a
JOIN (
    SELECT
        medical_condition,
        admission_type,
        quantile_cont(billing_amount, 0.25) AS q1,
        quantile_cont(billing_amount, 0.75) AS q3
    FROM silver_clean_admissions
    GROUP BY ALL
) USING (medical_condition, admission_type)
WHERE billing_amount > upper_fence
