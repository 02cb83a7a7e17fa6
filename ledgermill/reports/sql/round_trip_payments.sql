WITH payments AS (
    SELECT * FROM latest_txs WHERE value > 0 AND from_address <> to_address
)
SELECT p.tx_hash, p.from_address, p.to_address, p.value, r.tx_hash AS return_hash,
    r.block_timestamp - p.block_timestamp AS delay_seconds
FROM payments AS p JOIN payments AS r
    ON r.from_address = p.to_address AND r.to_address = p.from_address
WHERE delay_seconds BETWEEN 0 AND 604800
    AND abs(CAST(r.value - p.value AS HUGEINT)) <= CAST(p.value AS HUGEINT) // 20
QUALIFY row_number() OVER (PARTITION BY p.tx_hash ORDER BY r.block_timestamp, r.tx_hash) = 1
