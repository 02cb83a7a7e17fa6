WITH compared AS (
    SELECT block_hash, count(b.block_hash) > 0 AS delivered, max(declared_txs) AS declared_txs,
        count(DISTINCT tx_hash) AS found_txs
    FROM dated_blocks AS b FULL JOIN ledger_txs USING (block_hash)
    GROUP BY block_hash
)
SELECT block_hash,
    CASE WHEN NOT delivered THEN 'no_block' WHEN declared_txs IS NULL THEN 'undeclared'
        WHEN found_txs < declared_txs THEN 'short' ELSE 'excess' END AS finding,
    declared_txs, found_txs
FROM compared WHERE declared_txs IS DISTINCT FROM found_txs
