WITH RECURSIVE traits AS (
    SELECT scam_id, 'address' AS kind, address AS trait FROM scam_listings
    UNION
    SELECT scam_id, 'host', regexp_replace(translate(regexp_extract(url, '://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\.', '')
    FROM scam_listings
), links AS (
    SELECT DISTINCT a.scam_id AS src, b.scam_id AS dst
    FROM traits AS a JOIN traits AS b USING (kind, trait) WHERE trait <> ''
), reach AS (
    SELECT scam_id, scam_id AS other FROM scam_listings
    UNION SELECT scam_id, dst FROM reach JOIN links ON src = other
), members AS (
    SELECT scam_id, min(other) AS campaign_id, count(*) AS scam_count FROM reach GROUP BY scam_id
), takings AS (
    SELECT campaign_id, sum(value) AS wei
    FROM (SELECT DISTINCT campaign_id, address FROM members JOIN scam_listings USING (scam_id))
    JOIN ledger_txs ON to_address = address
    GROUP BY campaign_id
)
SELECT scam_id, campaign_id, scam_count, coalesce(wei, 0) AS campaign_value
FROM members LEFT JOIN takings USING (campaign_id)
