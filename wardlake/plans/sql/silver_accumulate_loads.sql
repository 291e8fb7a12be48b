-- uses: export_headers, typed_beside_raw(admissions_raw = export_records) as typed
WITH valid AS (
    SELECT * EXCLUDE (age, room_number, billing_amount, date_of_admission, discharge_date)
    FROM typed
    WHERE COLUMNS(*) IS NOT NULL AND typed_amount >= 0 AND NOT isnan(typed_amount)
),
firsts AS (SELECT * EXCLUDE (file_id), min(file_id) AS file_id FROM valid GROUP BY ALL)
SELECT
    file_id,
    accepted,
    records,
    records - kept AS invalid,
    kept - added AS repeated,
    added,
    (sum(added) OVER (ORDER BY file_id))::BIGINT AS table_records
FROM (
    SELECT
        *,
        (SELECT count(*) FROM typed WHERE file_id = file.file_id) AS records,
        (SELECT count(*) FROM valid WHERE file_id = file.file_id) AS kept,
        (SELECT count(*) FROM firsts WHERE file_id = file.file_id) AS added
    FROM export_headers AS file
)
