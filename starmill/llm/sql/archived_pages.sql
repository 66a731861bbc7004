WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to,
    coalesce(nullif(url.replace(' ', '%20').replace(chr(9), '%09').replace(chr(10), '%0A').replace(chr(13), '%0D'), ''),
        'about:blank') AS url
FROM payloads
