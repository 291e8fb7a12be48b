-- uses: silver_scd2_initial_load(admissions_raw = bronze_ingest_csv) as loaded
-- uses: gold_hospital_ranking(patient_history = loaded) as ranking
SELECT * FROM ranking
