-- uses: silver_clean_admissions
SELECT *, lower(trim(name, ' ')) AS normalized_name FROM silver_clean_admissions
