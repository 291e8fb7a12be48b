-- uses: scd2_late_backfill
SELECT * FROM scd2_late_backfill
