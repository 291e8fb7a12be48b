-- uses: typed_beside_raw
SELECT
    COLUMNS(lambda c: c NOT LIKE 'typed_%' AND c NOT LIKE 'first_%'),
    CASE
        WHEN first_missing IS NOT NULL THEN 'missing_value'
        WHEN first_unreadable IS NOT NULL THEN 'unreadable_value'
        ELSE 'negative_billing'
    END AS reason,
    coalesce(first_missing, first_unreadable, 'billing_amount') AS bad_column
FROM (
    SELECT
        *,
        list_position(list_value(*COLUMNS(lambda c: c NOT LIKE 'typed_%')), NULL) AS first_null,
        [
            'name', 'age', 'gender', 'blood_type', 'medical_condition', 'date_of_admission',
            'doctor', 'hospital', 'insurance_provider', 'billing_amount', 'room_number',
            'admission_type', 'discharge_date', 'medication', 'test_results'
        ][first_null] AS first_missing,
        CASE
            WHEN typed_age IS NULL THEN 'age'
            WHEN typed_admission IS NULL THEN 'date_of_admission'
            WHEN typed_amount IS NULL OR isnan(typed_amount) THEN 'billing_amount'
            WHEN typed_room IS NULL THEN 'room_number'
            WHEN typed_discharge IS NULL THEN 'discharge_date'
        END AS first_unreadable
    FROM typed_beside_raw
)
WHERE first_missing IS NOT NULL OR first_unreadable IS NOT NULL OR typed_amount < 0
