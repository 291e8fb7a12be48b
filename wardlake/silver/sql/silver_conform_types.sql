-- uses: typed_beside_raw
SELECT
    name, typed_age AS age, gender, blood_type, medical_condition,
    typed_admission AS admission_date, doctor, hospital, insurance_provider,
    typed_amount AS billing_amount, typed_room AS room_number, admission_type,
    typed_discharge AS discharge_date, medication, test_results
FROM typed_beside_raw
