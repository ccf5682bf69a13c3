WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(response = page_id, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to, true AS intact
FROM payloads
