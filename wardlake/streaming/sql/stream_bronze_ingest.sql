SELECT
    message_id,
    received_at,
    body IS NOT NULL AS well_formed,
    body ->> 'Name' AS name,
    body ->> 'Age' AS age,
    body ->> 'Gender' AS gender,
    body ->> 'Blood Type' AS blood_type,
    body ->> 'Medical Condition' AS medical_condition,
    body ->> 'Date of Admission' AS date_of_admission,
    body ->> 'Doctor' AS doctor,
    body ->> 'Hospital' AS hospital,
    body ->> 'Insurance Provider' AS insurance_provider,
    body ->> 'Billing Amount' AS billing_amount,
    body ->> 'Room Number' AS room_number,
    body ->> 'Admission Type' AS admission_type,
    body ->> 'Discharge Date' AS discharge_date,
    body ->> 'Medication' AS medication,
    body ->> 'Test Results' AS test_results
FROM (
    SELECT DISTINCT
        message_id,
        received_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM admission_messages
)
