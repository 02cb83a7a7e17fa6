WITH idle AS (
    SELECT address, max(block_timestamp) AS last_call,
        (SELECT max(block_timestamp) FROM ledger_txs) - max(block_timestamp) AS idle_seconds
    FROM ledger_contracts LEFT JOIN ledger_txs ON to_address = address
    GROUP BY address
)
SELECT address, last_call, idle_seconds // 86400 AS idle_days
FROM idle WHERE last_call IS NULL OR idle_seconds > 15552000
