-- uses: history_records
WITH screened AS (
    SELECT
        *,
        struct_pack(
            name, age, gender, blood_type, medical_condition, admission_date, doctor, hospital,
            insurance_provider, billing_amount, room_number, admission_type, discharge_date,
            medication, test_results
        ) AS record,
        CASE
            WHEN patient_key IS NULL OR effective_start_date IS NULL THEN 'unusable'
            WHEN change_id < max(change_id) OVER (PARTITION BY patient_key, effective_start_date)
                THEN 'superseded'
            WHEN effective_start_date <= (
                SELECT max(h.effective_start_date)
                FROM patient_history AS h
                WHERE h.patient_key = c.patient_key
            ) THEN 'late'
        END AS refusal
    FROM (SELECT DISTINCT * FROM patient_changes) AS c
),
ordered AS (
    SELECT *, row_number() OVER feed = 1 AS is_first, lag(record) OVER feed AS previous
    FROM screened
    WINDOW feed AS (PARTITION BY patient_key, refusal ORDER BY effective_start_date)
)
SELECT
    * EXCLUDE (record, refusal, is_first, previous),
    CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN NOT is_first AND record IS NOT DISTINCT FROM previous THEN 'unchanged'
        WHEN is_first AND EXISTS (
            FROM history_records AS h
            WHERE h.patient_key = c.patient_key
                AND h.is_current
                AND h.record IS NOT DISTINCT FROM c.record
        ) THEN 'unchanged'
        WHEN is_first AND patient_key NOT IN (SELECT patient_key FROM patient_history)
            THEN 'new_key'
        ELSE 'new_version'
    END AS action
FROM ordered AS c
