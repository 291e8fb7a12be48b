-- uses: silver_clean_admissions(admissions_raw = stream_bronze_ingest) as cleaned
SELECT * FROM cleaned
