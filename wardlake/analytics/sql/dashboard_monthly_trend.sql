-- uses: silver_clean_admissions
WITH calendar AS (
    SELECT
        medical_condition,
        unnest((
            SELECT generate_series(
                date_trunc('month', min(admission_date)), max(admission_date), INTERVAL 1 MONTH
            )
            FROM silver_clean_admissions
        )) AS month
    FROM (SELECT DISTINCT medical_condition FROM silver_clean_admissions)
),
counted AS (
    SELECT c.medical_condition, month, count(a.name) AS admissions
    FROM calendar AS c
    LEFT JOIN silver_clean_admissions AS a
        ON a.medical_condition = c.medical_condition AND date_trunc('month', admission_date) = month
    GROUP BY ALL
)
SELECT
    medical_condition,
    strftime(month, '%Y-%m') AS admission_month,
    admissions,
    admissions - lag(admissions, 1) OVER by_month AS month_change,
    admissions - lag(admissions, 12) OVER by_month AS year_change,
    avg(admissions) OVER (by_month ROWS 2 PRECEDING) AS trailing_average
FROM counted
WINDOW by_month AS (PARTITION BY medical_condition ORDER BY month)
