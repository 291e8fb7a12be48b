-- uses: patient_name_near_matches
WITH RECURSIVE links AS (
    SELECT name_a, name_b FROM patient_name_near_matches
    UNION ALL
    SELECT name_b, name_a FROM patient_name_near_matches
),
reachable (origin, normalized_name) AS (
    SELECT normalized_name, normalized_name FROM records_per_name
    UNION
    SELECT origin, name_b FROM reachable JOIN links ON name_a = normalized_name
)
SELECT
    origin AS normalized_name,
    first(r.normalized_name ORDER BY records DESC, r.normalized_name) AS leading_name,
    count(*) AS cluster_names,
    sum(records)::BIGINT AS cluster_records
FROM reachable AS r JOIN records_per_name USING (normalized_name)
GROUP BY origin
