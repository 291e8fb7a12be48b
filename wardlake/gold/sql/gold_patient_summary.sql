-- uses: scd2_current_view
SELECT * EXCLUDE (doctor, effective_start_date, effective_end_date, is_current)
FROM scd2_current_view
