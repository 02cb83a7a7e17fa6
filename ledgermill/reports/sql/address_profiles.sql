WITH sides AS (
    SELECT from_address AS address, to_address AS other, true AS sent, * FROM latest_txs
    UNION ALL SELECT to_address, from_address, false, * FROM latest_txs
)
SELECT address, count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
    coalesce(sum(value) FILTER (sent), 0) AS sent_value,
    coalesce(sum(value) FILTER (NOT sent), 0) AS received_value,
    count(DISTINCT other) FILTER (other <> address) AS counterparties,
    min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM sides WHERE address IS NOT NULL
GROUP BY address
