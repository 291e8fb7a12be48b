-- uses: silver_clean_admissions
SELECT
    medical_condition,
    admission_year,
    row_number() OVER (peers ORDER BY admissions DESC, hospital)::INTEGER AS place,
    hospital,
    admissions,
    admissions / sum(admissions) OVER peers AS share
FROM (
    SELECT
        medical_condition, year(admission_date)::INTEGER AS admission_year, hospital,
        count(*) AS admissions
    FROM silver_clean_admissions
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY medical_condition, admission_year)
QUALIFY place <= 10
