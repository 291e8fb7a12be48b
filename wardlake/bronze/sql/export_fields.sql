-- Each export line as a list of fields. Control characters stand in for inner quotes and commas.
SELECT
    file_id,
    is_header,
    trim(line, ' ') = '' AS is_blank,
    string_split(
        replace(
            array_to_string(
                [
                    CASE WHEN place % 2 = 1 THEN replace(stretch, ',', chr(2)) ELSE stretch END
                    FOR stretch, place IN string_split(replace(unmarked, '\"', chr(1)), '"')
                ],
                ''
            ),
            chr(1),
            '"'
        ),
        chr(2)
    ) AS fields
FROM (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        if(is_header, ltrim(line, chr(65279)), line) AS unmarked
    FROM export_lines
)
