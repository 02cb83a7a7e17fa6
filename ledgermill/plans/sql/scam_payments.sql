SELECT tx_hash, month, from_address, to_address, value, scam_id, category
FROM dated_txs JOIN scam_listings ON to_address = address
WHERE value IS NOT NULL AND month IS NOT NULL
