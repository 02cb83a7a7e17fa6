WITH incoming AS (
    SELECT * FROM export_txs WHERE month IS NOT NULL AND tx_hash <> ''
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY line_id DESC) = 1
)
SELECT tx_hash,
    CASE WHEN tx_hash IN (SELECT tx_hash FROM latest_txs) THEN 'replaced' ELSE 'inserted' END
        AS outcome,
    nullif(block_hash, '') AS block_hash, nullif(from_address, '') AS from_address,
    nullif(to_address, '') AS to_address, value, gas, gas_price, block_timestamp
FROM incoming
UNION ALL
SELECT tx_hash, 'kept', block_hash, from_address, to_address, value, gas, gas_price, block_timestamp
FROM latest_txs ANTI JOIN incoming USING (tx_hash)
