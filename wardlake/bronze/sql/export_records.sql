-- uses: export_fields, export_headers
SELECT file_id, nullif(COLUMNS(* EXCLUDE (file_id)), '') AS "\0"
FROM (
    SELECT
        file_id,
        fields[list_position(header, 'Name')] AS name,
        fields[list_position(header, 'Age')] AS age,
        fields[list_position(header, 'Gender')] AS gender,
        fields[list_position(header, 'Blood Type')] AS blood_type,
        fields[list_position(header, 'Medical Condition')] AS medical_condition,
        fields[list_position(header, 'Date of Admission')] AS date_of_admission,
        fields[list_position(header, 'Doctor')] AS doctor,
        fields[list_position(header, 'Hospital')] AS hospital,
        fields[list_position(header, 'Insurance Provider')] AS insurance_provider,
        fields[list_position(header, 'Billing Amount')] AS billing_amount,
        fields[list_position(header, 'Room Number')] AS room_number,
        fields[list_position(header, 'Admission Type')] AS admission_type,
        fields[list_position(header, 'Discharge Date')] AS discharge_date,
        fields[list_position(header, 'Medication')] AS medication,
        fields[list_position(header, 'Test Results')] AS test_results
    FROM export_fields JOIN export_headers USING (file_id)
    WHERE accepted AND NOT is_header AND NOT is_blank
)
