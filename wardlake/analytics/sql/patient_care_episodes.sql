-- uses: named_stays
WITH periods AS (SELECT DISTINCT normalized_name, admission_date, discharge_date FROM named_stays),
openings AS (
    SELECT DISTINCT normalized_name, admission_date AS episode_start
    FROM periods AS p
    WHERE NOT EXISTS (
        FROM periods AS earlier
        WHERE earlier.normalized_name = p.normalized_name
            AND earlier.admission_date < p.admission_date
            AND earlier.discharge_date >= p.admission_date
    )
)
SELECT
    s.normalized_name,
    episode_start,
    max(discharge_date) AS episode_end,
    count(*) AS stays,
    count(DISTINCT hospital) AS hospitals,
    sum(billing_amount) AS total_billing
FROM named_stays AS s
ASOF JOIN openings AS o
    ON s.normalized_name = o.normalized_name AND s.admission_date >= o.episode_start
GROUP BY ALL
