SELECT sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root FROM block_hex_lengths
