SELECT tx_hash, block_hash, from_address, to_address, value, gas, gas_price, block_timestamp,
    deliveries, block_count
FROM latest_txs JOIN (
    SELECT tx_hash, count(*) AS deliveries, count(DISTINCT block_hash) AS block_count
    FROM ledger_txs GROUP BY tx_hash
) USING (tx_hash)
