-- uses: records_per_name
-- Two names match if they fit one pattern in which a single place is open.
WITH patterns AS (
    SELECT DISTINCT
        normalized_name,
        gender,
        blood_type,
        left(normalized_name, place) AS head,
        unnest([substr(normalized_name, place + 1), substr(normalized_name, place + 2)]) AS tail
    FROM (
        SELECT *, unnest(range(length(normalized_name) + 1)) AS place
        FROM (SELECT DISTINCT normalized_name, gender, blood_type FROM named_admissions)
    )
)
SELECT DISTINCT
    a.normalized_name AS name_a,
    b.normalized_name AS name_b,
    counted_a.records AS records_a,
    counted_b.records AS records_b
FROM patterns AS a
JOIN patterns AS b USING (gender, blood_type, head, tail)
JOIN records_per_name AS counted_a ON counted_a.normalized_name = a.normalized_name
JOIN records_per_name AS counted_b ON counted_b.normalized_name = b.normalized_name
WHERE a.normalized_name < b.normalized_name
