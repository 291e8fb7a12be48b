-- uses: silver_scd2_initial_load(admissions_raw = stream_bronze_ingest) as patients
-- uses: gold_hospital_analytics(patient_history = patients) as mart
SELECT * FROM mart
