-- uses: named_admissions
SELECT
    normalized_name,
    count(*) AS records,
    count(DISTINCT lower(trim(gender, ' '))) AS genders,
    count(DISTINCT lower(trim(blood_type, ' '))) AS blood_types,
    max(year(admission_date) - age) - min(year(admission_date) - age) AS birth_year_spread
FROM named_admissions
GROUP BY normalized_name
HAVING genders > 1 OR blood_types > 1 OR birth_year_spread > 1
