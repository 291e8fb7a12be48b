-- Each raw row with the typed values of its five columns that are not text.
SELECT
    *,
    CASE WHEN regexp_full_match(age, '\s*[+-]?\d+\s*')
        THEN try_cast(age AS INTEGER) END AS typed_age,
    CASE WHEN regexp_full_match(room_number, '\s*[+-]?\d+\s*')
        THEN try_cast(room_number AS INTEGER) END AS typed_room,
    CASE
        WHEN regexp_full_match(billing_amount, '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*')
        THEN try_cast(billing_amount AS DOUBLE)
    END AS typed_amount,
    CASE
        WHEN regexp_full_match(date_of_admission, '\d{4}-\d\d-\d\d') AND date_of_admission >= '0001'
        THEN try_cast(date_of_admission AS DATE)
    END AS typed_admission,
    CASE
        WHEN regexp_full_match(discharge_date, '\d{4}-\d\d-\d\d') AND discharge_date >= '0001'
        THEN try_cast(discharge_date AS DATE)
    END AS typed_discharge
FROM admissions_raw
