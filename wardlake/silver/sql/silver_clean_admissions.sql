-- uses: silver_complete_records
SELECT * FROM silver_complete_records WHERE billing_amount >= 0
