-- uses: silver_dedup_records
SELECT column_name, raw_nulls, typed_nulls - raw_nulls AS cast_failures, deduplicated_nulls
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) AS "\0"
        FROM (SELECT * RENAME (date_of_admission AS admission_date) FROM admissions_raw)
    ) ON COLUMNS(*) INTO NAME column_name VALUE raw_nulls
)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM silver_conform_types)
    ON COLUMNS(*) INTO NAME column_name VALUE typed_nulls
) USING (column_name)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM silver_dedup_records)
    ON COLUMNS(*) INTO NAME column_name VALUE deduplicated_nulls
) USING (column_name)
