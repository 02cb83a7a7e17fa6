WITH medians AS (
    SELECT block_hash, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS median_price
    FROM latest_txs WHERE gas_price IS NOT NULL
    GROUP BY block_hash
)
SELECT tx_hash, block_hash, from_address, gas_price, median_price,
    CAST(gas * CAST(gas_price - median_price AS HUGEINT) AS DECIMAL(38, 0)) AS excess_fee
FROM latest_txs JOIN medians USING (block_hash)
WHERE median_price > 0 AND CAST(gas_price AS HUGEINT) // 10 >= CAST(median_price AS HUGEINT)
