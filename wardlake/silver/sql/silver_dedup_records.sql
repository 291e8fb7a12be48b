-- uses: silver_conform_types
SELECT *, count(*) AS copies FROM silver_conform_types GROUP BY ALL
