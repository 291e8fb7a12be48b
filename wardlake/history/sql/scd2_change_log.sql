-- uses: preferred_versions
WITH as_text AS (
    SELECT
        patient_key,
        effective_start_date,
        printf('%.6f', billing_amount) AS billing_amount,
        COLUMNS(* EXCLUDE (
            patient_key, billing_amount, effective_start_date, effective_end_date, is_current,
            record
        ))::VARCHAR
    FROM preferred_versions
)
SELECT
    patient_key, effective_start_date, column_name,
    lag(new_value) OVER timeline AS old_value, new_value
FROM as_text
UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (patient_key, effective_start_date)))
)
WINDOW timeline AS (PARTITION BY patient_key, column_name ORDER BY effective_start_date)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
