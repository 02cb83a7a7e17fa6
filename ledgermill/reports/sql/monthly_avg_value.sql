SELECT month, CAST(sum(value) AS DOUBLE) / count(*) AS avg_value
FROM export_txs WHERE month IS NOT NULL AND value IS NOT NULL
GROUP BY month
