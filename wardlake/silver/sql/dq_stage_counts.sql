-- uses: silver_dedup_records, silver_clean_admissions
SELECT *, coalesce(lag(records) OVER (ORDER BY stage_no) - records, 0) AS removed
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS records FROM admissions_raw
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM silver_dedup_records
    UNION ALL SELECT 3, 'complete', count(*) FROM silver_complete_records
    UNION ALL SELECT 4, 'valid', count(*) FROM silver_clean_admissions
)
