-- Every delivery in the feed, with the UTC day and month of its block.
SELECT *, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day,
    strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month
FROM ledger_txs
