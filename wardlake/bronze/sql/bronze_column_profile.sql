WITH cells AS (
    SELECT * FROM admissions_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
names AS (
    SELECT unnest(listed) AS column_name, generate_subscripts(listed, 1)::INTEGER AS position
    FROM (
        SELECT [
            'name', 'age', 'gender', 'blood_type', 'medical_condition', 'date_of_admission',
            'doctor', 'hospital', 'insurance_provider', 'billing_amount', 'room_number',
            'admission_type', 'discharge_date', 'medication', 'test_results'
        ] AS listed
    )
)
SELECT
    position,
    column_name,
    (SELECT count(*) FROM admissions_raw) AS records,
    count(value) AS filled,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank,
    count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND regexp_matches(value, '[^ ]'))
        AS padded,
    max(length(value))::INTEGER AS longest
FROM names LEFT JOIN cells USING (column_name)
GROUP BY position, column_name
