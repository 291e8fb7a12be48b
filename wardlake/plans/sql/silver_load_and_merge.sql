-- uses: silver_scd2_initial_load as loaded
-- uses: changes_keyed_by_name as feed
-- uses: silver_scd2_merge(patient_history = loaded, patient_changes = feed) as merged
SELECT * FROM merged
