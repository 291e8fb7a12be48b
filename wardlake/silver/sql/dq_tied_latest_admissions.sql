-- uses: named_admissions
WITH on_latest_day AS (
    SELECT * FROM named_admissions
    QUALIFY admission_date = max(admission_date) OVER (PARTITION BY normalized_name)
)
SELECT
    normalized_name,
    admission_date,
    count(*) AS records,
    concat_ws(
        ', ',
        if(count(DISTINCT name) > 1, 'name', NULL),
        if(count(DISTINCT age) > 1, 'age', NULL),
        if(count(DISTINCT gender) > 1, 'gender', NULL),
        if(count(DISTINCT blood_type) > 1, 'blood_type', NULL),
        if(count(DISTINCT medical_condition) > 1, 'medical_condition', NULL),
        if(count(DISTINCT doctor) > 1, 'doctor', NULL),
        if(count(DISTINCT hospital) > 1, 'hospital', NULL),
        if(count(DISTINCT insurance_provider) > 1, 'insurance_provider', NULL),
        if(count(DISTINCT billing_amount) > 1, 'billing_amount', NULL),
        if(count(DISTINCT room_number) > 1, 'room_number', NULL),
        if(count(DISTINCT admission_type) > 1, 'admission_type', NULL),
        if(count(DISTINCT discharge_date) > 1, 'discharge_date', NULL),
        if(count(DISTINCT medication) > 1, 'medication', NULL),
        if(count(DISTINCT test_results) > 1, 'test_results', NULL)
    ) AS differing_columns
FROM on_latest_day
GROUP BY normalized_name, admission_date
HAVING records > 1
