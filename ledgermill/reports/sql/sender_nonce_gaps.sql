SELECT from_address,
    lag(nonce) OVER (PARTITION BY from_address ORDER BY nonce) + 1 AS first_missing,
    nonce - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM (SELECT DISTINCT from_address, nonce FROM ledger_txs)
WHERE from_address IS NOT NULL AND nonce IS NOT NULL
QUALIFY missing_count > 0
