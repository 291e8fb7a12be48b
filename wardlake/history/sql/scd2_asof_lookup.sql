-- uses: named_admissions, preferred_versions
WITH keyed AS (
    SELECT * EXCLUDE (normalized_name)
    FROM named_admissions LEFT JOIN patient_registry USING (normalized_name)
),
in_force AS (
    SELECT
        asked.patient_key,
        asked.admission_date,
        v.effective_start_date AS version_start_date,
        v.hospital AS version_hospital,
        v.insurance_provider AS version_insurance_provider
    FROM (SELECT DISTINCT patient_key, admission_date FROM keyed) AS asked
    JOIN preferred_versions AS v
        ON v.patient_key = asked.patient_key
        AND asked.admission_date BETWEEN v.effective_start_date AND v.effective_end_date
    QUALIFY v.effective_start_date
        = max(v.effective_start_date) OVER (PARTITION BY asked.patient_key, asked.admission_date)
)
SELECT * FROM keyed LEFT JOIN in_force USING (patient_key, admission_date)
