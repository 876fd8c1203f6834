WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
),
typed AS (
    SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page AS revisits
    FROM payloads
)
SELECT page_id,
       payload_bytes,
       payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_page END AS refers_to
FROM typed
