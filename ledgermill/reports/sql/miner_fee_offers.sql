SELECT miner, b.month, count(DISTINCT block_hash) AS block_count, count(tx_hash) AS tx_count,
    CAST(coalesce(sum(gas * CAST(gas_price AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS offered_fees
FROM dated_blocks AS b LEFT JOIN latest_txs USING (block_hash)
WHERE miner IS NOT NULL AND b.month IS NOT NULL
GROUP BY miner, b.month
