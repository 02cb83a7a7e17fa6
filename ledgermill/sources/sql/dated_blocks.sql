-- Each block of the feed once, with its UTC day and month.
SELECT DISTINCT *, CAST(make_timestamp(block_timestamp * 1000000) AS DATE) AS day,
    strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m') AS month
FROM ledger_blocks
