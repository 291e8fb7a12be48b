WITH newest AS (
    SELECT patient_key, lower(trim(name, ' ')) AS latest_name
    FROM patient_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_key ORDER BY effective_start_date DESC, latest_name NULLS FIRST
    )
)
SELECT
    coalesce(n.patient_key, r.patient_key) AS patient_key,
    CASE
        WHEN r.patient_key IS NULL THEN 'unregistered'
        WHEN n.patient_key IS NULL THEN 'no_history'
        WHEN latest_name IS DISTINCT FROM normalized_name THEN 'renamed'
    END AS problem,
    normalized_name AS registered_name,
    latest_name
FROM newest AS n FULL JOIN patient_registry AS r ON n.patient_key = r.patient_key
WHERE problem IS NOT NULL
