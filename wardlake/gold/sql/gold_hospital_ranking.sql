-- uses: gold_hospital_analytics
SELECT
    dense_rank() OVER (ORDER BY total_patients DESC)::INTEGER AS hospital_rank,
    hospital, total_patients, total_billing, average_billing, average_age
FROM gold_hospital_analytics
