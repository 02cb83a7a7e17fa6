SELECT lag(block_number) OVER (ORDER BY block_number) + 1 AS first_missing,
    block_number - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM (SELECT DISTINCT block_number FROM ledger_blocks)
QUALIFY missing_count > 0
