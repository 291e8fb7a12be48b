-- uses: records_per_name
SELECT normalized_name, printf('P%05d', row_number() OVER (ORDER BY normalized_name)) AS patient_key
FROM records_per_name
