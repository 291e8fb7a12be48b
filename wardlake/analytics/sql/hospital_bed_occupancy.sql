-- uses: silver_clean_admissions
SELECT
    hospital,
    strftime(day, '%Y-%m') AS occupancy_month,
    sum(beds)::BIGINT AS bed_nights,
    max(beds) AS peak_beds,
    first(day ORDER BY beds DESC, day)::DATE AS peak_date
FROM (
    SELECT hospital, day, count(*) AS beds
    FROM (
        SELECT hospital, unnest(range(admission_date, discharge_date, INTERVAL 1 DAY)) AS day
        FROM silver_clean_admissions
    )
    GROUP BY ALL
)
GROUP BY ALL
