-- uses: silver_clean_admissions
SELECT
    *,
    admissions / sum(admissions) OVER (PARTITION BY medical_condition, medication) AS share,
    sum(admissions) OVER (PARTITION BY medical_condition, test_results)
        / sum(admissions) OVER (PARTITION BY medical_condition) AS condition_share
FROM (
    SELECT medical_condition, medication, test_results, count(*) AS admissions
    FROM silver_clean_admissions
    GROUP BY ALL
)
