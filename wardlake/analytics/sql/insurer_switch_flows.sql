-- uses: preferred_versions
SELECT
    year(effective_start_date)::INTEGER AS switch_year,
    from_insurer,
    to_insurer,
    count(*) AS switches,
    count(DISTINCT patient_key) AS patients
FROM (
    SELECT
        patient_key,
        effective_start_date,
        lower(trim(insurance_provider, ' ')) AS to_insurer,
        lag(to_insurer) OVER (PARTITION BY patient_key ORDER BY effective_start_date)
            AS from_insurer
    FROM preferred_versions
    WHERE insurance_provider IS NOT NULL
)
WHERE from_insurer <> to_insurer
GROUP BY ALL
