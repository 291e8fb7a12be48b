-- uses: silver_complete_records
SELECT count(*) AS records, count(*) FILTER (discharge_date < admission_date) AS invalid_dates
FROM silver_complete_records
