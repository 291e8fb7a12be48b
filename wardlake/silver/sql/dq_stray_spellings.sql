-- uses: silver_clean_admissions
WITH spellings AS (
    SELECT column_name, value, count(*) AS records
    FROM silver_clean_admissions
    UNPIVOT (
        value FOR column_name IN (
            gender, blood_type, medical_condition, insurance_provider, admission_type, medication,
            test_results
        )
    )
    GROUP BY ALL
)
SELECT
    *,
    first_value(value) OVER alike AS usual_value,
    first_value(records) OVER alike AS usual_records
FROM spellings
WINDOW alike AS (PARTITION BY column_name, lower(trim(value, ' ')) ORDER BY records DESC, value)
QUALIFY value <> usual_value
