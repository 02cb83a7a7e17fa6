SELECT DISTINCT ON (line)
    tx_hash, month, from_address, to_address, value, gas, gas_price, block_timestamp
FROM export_txs WHERE month IS NOT NULL
