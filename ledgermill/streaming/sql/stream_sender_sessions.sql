WITH flagged AS (
    SELECT from_address, block_timestamp, value,
        block_timestamp - lag(block_timestamp) OVER by_time > 1800 AS opens
    FROM ledger_txs WHERE from_address IS NOT NULL AND block_timestamp IS NOT NULL
    WINDOW by_time AS (PARTITION BY from_address ORDER BY block_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS n
    FROM flagged
)
SELECT from_address, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
    count(*) AS tx_count, coalesce(sum(value), 0) AS total_value
FROM numbered GROUP BY from_address, n
