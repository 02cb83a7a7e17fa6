SELECT to_address AS address, month, CAST(sum(gas) AS BIGINT) AS total_gas, count(*) AS tx_count,
    count(*) OVER () AS full_rows
FROM dated_txs WHERE to_address IS NOT NULL AND gas IS NOT NULL AND month IS NOT NULL
GROUP BY to_address, month
ORDER BY address, month LIMIT 1000
