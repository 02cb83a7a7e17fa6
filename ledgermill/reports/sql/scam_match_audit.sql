WITH listed AS (
    SELECT DISTINCT scam_id, address,
        translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS loose
    FROM scam_listings
)
SELECT scam_id, address, count(*) FILTER (to_address = address) AS exact_count,
    count(*) FILTER (to_address <> address) AS missed_count,
    coalesce(sum(value) FILTER (to_address <> address), 0) AS missed_value
FROM listed JOIN ledger_txs ON loose =
    translate(trim(to_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE loose <> ''
GROUP BY scam_id, address HAVING missed_count > 0
