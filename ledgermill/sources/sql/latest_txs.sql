-- The latest delivery of each transaction in the feed.
SELECT * FROM dated_txs
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY loaded_at DESC) = 1
