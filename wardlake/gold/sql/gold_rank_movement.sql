-- uses: preferred_versions
WITH in_force AS (
    SELECT day, hospital
    FROM preferred_versions
    JOIN (VALUES (DATE '2023-12-31'), (DATE '2024-12-31')) AS days (day)
        ON day BETWEEN effective_start_date AND effective_end_date
    QUALIFY effective_start_date = max(effective_start_date) OVER (PARTITION BY day, patient_key)
),
ranked AS (
    SELECT
        day,
        hospital,
        count(*) AS patients,
        dense_rank() OVER (PARTITION BY day ORDER BY count(*) DESC)::INTEGER AS place
    FROM in_force
    GROUP BY day, hospital
)
SELECT
    hospital,
    coalesce(max(patients) FILTER (year(day) = 2023), 0) AS patients_before,
    coalesce(max(patients) FILTER (year(day) = 2024), 0) AS patients_after,
    max(place) FILTER (year(day) = 2023) AS rank_before,
    max(place) FILTER (year(day) = 2024) AS rank_after,
    rank_before - rank_after AS rank_change
FROM ranked
GROUP BY hospital
