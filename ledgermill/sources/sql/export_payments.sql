-- Each pair of an exported transaction with a value and a scam line with its recipient's address.
SELECT scam_id, category, month, value
FROM export_txs JOIN export_scams ON to_address = address
WHERE month IS NOT NULL AND value IS NOT NULL
