-- uses: named_admissions
SELECT normalized_name, count(*) AS records FROM named_admissions GROUP BY normalized_name
