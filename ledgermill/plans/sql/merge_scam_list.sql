WITH incoming AS (
    SELECT f[1] AS scam_id, f[7] AS address, nullif(f[5], '') AS category,
        nullif(f[8], '') AS status
    FROM strict_csv_lines
    WHERE export_name = 'scams' AND len(f) = 8 AND f[1] <> '' AND f[7] <> ''
        AND [f[1], f[5], f[7]] <> ['scam_id', 'category', 'address']
    QUALIFY row_number() OVER (PARTITION BY f[1], f[7] ORDER BY line_id DESC) = 1
), kept AS (
    SELECT scam_id, address, category, status FROM scam_listings WHERE address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY scam_id, address ORDER BY category NULLS LAST, status NULLS LAST) = 1
)
SELECT scam_id, address,
    CASE WHEN k.scam_id IS NULL THEN 'added' WHEN i.scam_id IS NULL THEN 'withdrawn'
        WHEN i.category IS DISTINCT FROM k.category OR i.status IS DISTINCT FROM k.status
        THEN 'changed' ELSE 'same' END AS outcome,
    CASE WHEN i.scam_id IS NULL THEN k.category ELSE i.category END AS category,
    CASE WHEN i.scam_id IS NULL THEN k.status ELSE i.status END AS status,
    k.category AS old_category, k.status AS old_status
FROM kept AS k FULL JOIN incoming AS i USING (scam_id, address)
