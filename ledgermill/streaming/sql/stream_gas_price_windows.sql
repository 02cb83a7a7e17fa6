SELECT window_start, count(*) AS tx_count, min(gas_price) AS min_gas_price,
    max(gas_price) AS max_gas_price, CAST(sum(gas_price) AS DOUBLE) / count(*) AS avg_gas_price
FROM (
    SELECT (block_timestamp // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start, gas_price
    FROM ledger_txs
    WHERE gas_price IS NOT NULL AND epoch_us(loaded_at) <= (block_timestamp + 3600) * 1000000
)
GROUP BY window_start
