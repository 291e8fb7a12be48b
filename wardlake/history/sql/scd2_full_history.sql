-- uses: silver_keyed_admissions
SELECT
    *,
    admission_date AS effective_start_date,
    coalesce(lead(admission_date) OVER timeline - 1, DATE '9999-12-31') AS effective_end_date,
    lead(admission_date) OVER timeline IS NULL AS is_current
FROM (SELECT DISTINCT ON (patient_key, admission_date) *
      FROM silver_keyed_admissions AS a ORDER BY a)
WINDOW timeline AS (PARTITION BY patient_key ORDER BY admission_date)
