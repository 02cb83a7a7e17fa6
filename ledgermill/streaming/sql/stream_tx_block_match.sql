SELECT DISTINCT tx_hash, block_hash, b.block_number, miner, b.block_timestamp
FROM ledger_txs JOIN dated_blocks AS b USING (block_hash)
