-- uses: silver_keyed_admissions
SELECT
    *,
    admission_date AS effective_start_date,
    DATE '9999-12-31' AS effective_end_date,
    true AS is_current
FROM silver_keyed_admissions AS a
QUALIFY row_number() OVER (PARTITION BY patient_key ORDER BY admission_date DESC, a) = 1
