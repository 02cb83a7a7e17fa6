SELECT * EXCLUDE (sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root, is_header)
FROM export_blocks WHERE NOT is_header
