-- What the archives must say of each page. Five hex digits of a digest are four letters of base32.
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) % 32
            ]
            FOR i IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
