-- uses: export_records
SELECT * EXCLUDE (file_id) FROM export_records
