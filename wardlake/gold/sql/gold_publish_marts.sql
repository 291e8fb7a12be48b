-- uses: current_figures
SELECT 'patient_summary' AS mart, count(*) AS records, count(*) AS patients FROM scd2_current_view
UNION ALL
SELECT mart, count(total_patients), coalesce(sum(total_patients), 0)::BIGINT
FROM (
    VALUES
        ('hospital_analytics', 'hospital'),
        ('condition_analytics', 'medical_condition'),
        ('insurance_analytics', 'insurance_provider'),
        ('monthly_admission', 'admission_month'),
        ('admission_type', 'admission_type'),
        ('hospital_ranking', 'hospital')
) AS marts (mart, grouped_by)
LEFT JOIN current_figures USING (grouped_by)
GROUP BY mart
