-- uses: history_records
SELECT * EXCLUDE (record_order)
FROM history_records
QUALIFY row_number() OVER (
    PARTITION BY patient_key, effective_start_date
    ORDER BY effective_end_date DESC, is_current DESC, record_order
) = 1
