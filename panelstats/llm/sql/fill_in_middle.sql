WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
        len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT
        *,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:n], ''), '') AS suffix,
        CASE
            WHEN whole = '' OR doc_id IS NULL OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM split
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
