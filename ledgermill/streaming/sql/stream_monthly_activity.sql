SELECT month, count(*) AS tx_count, CAST(sum(value) AS DOUBLE) / count(value) AS avg_value,
    CAST(sum(gas_price) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM export_txs WHERE month IS NOT NULL
GROUP BY month
