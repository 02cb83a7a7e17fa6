SELECT month, CAST(sum(gas_price) AS DOUBLE) AS total_gas_price, count(*) AS tx_count,
    total_gas_price / tx_count AS avg_gas_price
FROM export_txs WHERE month IS NOT NULL AND gas_price IS NOT NULL
GROUP BY month
