-- uses: scd2_merge_literal, silver_scd2_merge
WITH counted AS (
    SELECT patient_key, 'only_unguarded' AS figure
    FROM (FROM scd2_merge_literal EXCEPT ALL FROM silver_scd2_merge)
    UNION ALL
    SELECT patient_key, 'only_safe' FROM (FROM silver_scd2_merge EXCEPT ALL FROM scd2_merge_literal)
    UNION ALL
    SELECT patient_key, 'current_unguarded' FROM scd2_merge_literal WHERE is_current
    UNION ALL
    SELECT patient_key, 'current_safe' FROM silver_scd2_merge WHERE is_current
)
SELECT
    patient_key,
    count(*) FILTER (figure = 'only_unguarded') AS only_unguarded,
    count(*) FILTER (figure = 'only_safe') AS only_safe,
    count(*) FILTER (figure = 'current_unguarded') AS current_unguarded,
    count(*) FILTER (figure = 'current_safe') AS current_safe
FROM counted
GROUP BY patient_key
HAVING only_unguarded + only_safe > 0
