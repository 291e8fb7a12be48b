-- uses: silver_complete_records
SELECT
    count(*) AS records,
    min(age) AS minimum_age,
    max(age) AS maximum_age,
    avg(age) AS average_age,
    min(billing_amount) AS minimum_billing,
    max(billing_amount) AS maximum_billing,
    avg(billing_amount) AS average_billing
FROM silver_complete_records
