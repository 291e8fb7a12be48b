-- uses: named_stays
WITH days_before_a_stay AS (
    SELECT DISTINCT
        normalized_name, admission_date - unnest(range(1, 31))::INTEGER AS discharge_date
    FROM named_stays
)
SELECT
    hospital,
    count(*) AS stays,
    count(d.normalized_name) AS readmitted,
    readmitted / stays AS readmission_rate
FROM named_stays LEFT JOIN days_before_a_stay AS d USING (normalized_name, discharge_date)
GROUP BY hospital
