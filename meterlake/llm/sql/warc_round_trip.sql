WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS response_id FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four of base32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM records
