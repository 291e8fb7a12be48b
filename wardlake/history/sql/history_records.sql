-- The history rows with their fifteen values as one `record`, and their place in record order.
SELECT
    *,
    struct_pack(
        name, age, gender, blood_type, medical_condition, admission_date, doctor, hospital,
        insurance_provider, billing_amount, room_number, admission_type, discharge_date,
        medication, test_results
    ) AS record,
    row_number() OVER (
        ORDER BY
            name NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, blood_type NULLS FIRST,
            medical_condition NULLS FIRST, admission_date NULLS FIRST, doctor NULLS FIRST,
            hospital NULLS FIRST, insurance_provider NULLS FIRST, billing_amount NULLS FIRST,
            room_number NULLS FIRST, admission_type NULLS FIRST, discharge_date NULLS FIRST,
            medication NULLS FIRST, test_results NULLS FIRST
    ) AS record_order
FROM patient_history
