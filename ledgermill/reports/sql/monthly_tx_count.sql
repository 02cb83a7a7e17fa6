SELECT month, count(*) AS tx_count FROM export_txs WHERE month IS NOT NULL GROUP BY month
