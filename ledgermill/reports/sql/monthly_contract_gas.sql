SELECT month, CAST(sum(gas) AS BIGINT) AS total_gas, count(*) AS tx_count, avg(gas) AS avg_gas
FROM export_txs JOIN export_contracts ON to_address = address
WHERE month IS NOT NULL AND gas_price IS NOT NULL AND gas IS NOT NULL
GROUP BY month
