-- uses: records_per_name
SELECT * FROM records_per_name WHERE records > 1
