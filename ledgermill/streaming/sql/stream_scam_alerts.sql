SELECT DISTINCT tx_hash, scam_id, to_address, value
FROM ledger_txs JOIN scam_listings ON to_address = address
WHERE value > 0
