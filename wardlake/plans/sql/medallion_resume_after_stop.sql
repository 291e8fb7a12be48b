-- uses: silver_clean_admissions, silver_load_and_merge
-- uses: gold_publish_marts(patient_history = silver_load_and_merge) as marts
SELECT 'silver_admissions' AS table_name, count(*) AS records FROM silver_clean_admissions
UNION ALL SELECT 'patient_scd', count(*) FROM silver_load_and_merge
UNION ALL SELECT mart, records FROM marts
