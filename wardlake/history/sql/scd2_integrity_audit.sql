WITH periods AS (
    SELECT
        patient_key,
        effective_start_date - max(effective_end_date) OVER (
            PARTITION BY patient_key
            ORDER BY effective_start_date, effective_end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS distance
    FROM (
        SELECT DISTINCT patient_key, effective_start_date, effective_end_date
        FROM patient_history
        WHERE effective_start_date <= effective_end_date
    )
),
counted AS (
    SELECT
        patient_key,
        count(*) AS versions,
        count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (effective_end_date < effective_start_date) AS inverted_rows,
        count(*) - count(DISTINCT h) AS repeated_rows,
        (SELECT count(*) FROM periods AS p WHERE p.patient_key = h.patient_key AND distance <= 0)
            AS "overlaps",
        (SELECT count(*) FROM periods AS p WHERE p.patient_key = h.patient_key AND distance > 1)
            AS gaps
    FROM patient_history AS h
    GROUP BY patient_key
)
SELECT * FROM counted
WHERE current_rows <> 1 OR inverted_rows + repeated_rows + "overlaps" + gaps > 0
