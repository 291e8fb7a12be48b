-- uses: typed_beside_raw(admissions_raw = stream_bronze_ingest) as typed
SELECT
    to_timestamp(floor(epoch(coalesce(m.sent_at, m.received_at)) / 3600) * 3600) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (NOT well_formed) AS malformed,
    count(DISTINCT message_id) FILTER (
        well_formed AND message_id NOT IN (
            SELECT message_id
            FROM typed
            WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(typed_amount) AND typed_amount >= 0
        )
    ) AS rejected,
    count(DISTINCT message_id) FILTER (epoch_us(m.received_at) - epoch_us(m.sent_at) > 3600000000)
        AS late
FROM admission_messages AS m JOIN typed USING (message_id)
GROUP BY hour_start
