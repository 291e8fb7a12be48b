-- uses: gold_hospital_analytics
-- uses: gold_hospital_analytics(patient_history = silver_scd2_merge) as merged_mart
SELECT
    coalesce(new.hospital, old.hospital) AS hospital,
    CASE
        WHEN old.total_patients IS NULL THEN 'insert'
        WHEN new.total_patients IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    new.* EXCLUDE (hospital)
FROM gold_hospital_analytics AS old
FULL JOIN merged_mart AS new ON old.hospital IS NOT DISTINCT FROM new.hospital
WHERE old IS DISTINCT FROM new
