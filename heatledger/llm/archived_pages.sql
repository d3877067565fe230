WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        sha1(coalesce(html, '')) AS hex
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string(list_transform(range(32), lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hex, 1 + digit // 4 * 5, 5))::BIGINT >> (15 - digit % 4 * 5)) % 32
    ]), '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
