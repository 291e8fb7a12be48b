-- uses: silver_conform_types
SELECT DISTINCT * FROM silver_conform_types
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(billing_amount)
