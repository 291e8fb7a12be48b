-- uses: export_fields, export_headers
SELECT
    file_id, header_columns, missing_columns, extra_columns, accepted,
    count(*) FILTER (NOT is_header AND NOT is_blank) AS data_lines,
    count(*) FILTER (NOT is_header AND is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank AND len(fields) < header_columns) AS short_lines,
    count(*) FILTER (NOT is_blank AND len(fields) > header_columns) AS long_lines
FROM export_fields JOIN export_headers USING (file_id)
GROUP BY ALL
