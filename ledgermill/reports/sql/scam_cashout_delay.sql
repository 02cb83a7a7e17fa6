WITH payments AS (
    SELECT * FROM latest_txs WHERE value > 0 AND day IS NOT NULL AND from_address <> to_address
), paid_in AS (
    SELECT * FROM payments WHERE to_address IN (SELECT address FROM scam_listings)
)
SELECT p.tx_hash, p.to_address AS scam_address, c.tx_hash AS cashout_hash,
    c.to_address AS cashout_to, c.block_timestamp - p.block_timestamp AS delay_seconds
FROM paid_in AS p LEFT JOIN payments AS c
    ON c.from_address = p.to_address AND c.block_timestamp >= p.block_timestamp
QUALIFY row_number() OVER (PARTITION BY p.tx_hash ORDER BY c.block_timestamp, c.tx_hash) = 1
