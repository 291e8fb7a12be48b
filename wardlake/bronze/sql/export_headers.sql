-- uses: export_fields
SELECT
    file_id,
    fields AS header,
    len(fields)::INTEGER AS header_columns,
    len([h FOR h IN expected IF NOT list_contains(fields, h)])::INTEGER AS missing_columns,
    len([f FOR f IN fields IF NOT list_contains(expected, f)])::INTEGER AS extra_columns,
    list_sort([f FOR f IN fields IF list_contains(expected, f)]) = list_sort(expected) AS accepted
FROM (
    SELECT
        *,
        [
            'Name', 'Age', 'Gender', 'Blood Type', 'Medical Condition', 'Date of Admission',
            'Doctor', 'Hospital', 'Insurance Provider', 'Billing Amount', 'Room Number',
            'Admission Type', 'Discharge Date', 'Medication', 'Test Results'
        ] AS expected
    FROM export_fields
    WHERE is_header
)
