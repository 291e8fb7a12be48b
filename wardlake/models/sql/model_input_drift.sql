-- uses: silver_clean_admissions
WITH counts AS (
    SELECT
        if(admission_date < DATE '2025-01-01', NULL, strftime(admission_date, '%Y-%m')) AS month,
        feature,
        value,
        count(*) AS n
    FROM silver_clean_admissions
    UNPIVOT (
        value FOR feature IN (
            gender, blood_type, medical_condition, insurance_provider, admission_type, medication,
            test_results
        )
    )
    GROUP BY ALL
),
compared AS (
    SELECT
        m.month AS admission_month,
        feature,
        value,
        coalesce(sum(n) FILTER (c.month IS NOT NULL), 0) AS in_month,
        coalesce(sum(n) FILTER (c.month IS NULL), 0) AS in_baseline
    FROM (SELECT DISTINCT month FROM counts WHERE month IS NOT NULL) AS m
    JOIN counts AS c ON c.month IS NULL OR c.month = m.month
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (in_month + 1) / (sum(in_month) OVER w + count(*) OVER w) AS p,
        (in_baseline + 1) / (sum(in_baseline) OVER w + count(*) OVER w) AS b
    FROM compared
    WINDOW w AS (PARTITION BY admission_month, feature)
)
SELECT
    admission_month, feature, sum(in_month)::BIGINT AS records,
    sum((p - b) * ln(p / b)) AS stability_index
FROM shares
GROUP BY ALL
