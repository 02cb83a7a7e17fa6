SELECT * EXCLUDE (file_name, line, is_header) FROM export_txs WHERE month IS NOT NULL
