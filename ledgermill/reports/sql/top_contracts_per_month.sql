SELECT month,
    CAST(row_number() OVER (PARTITION BY month ORDER BY sum(value) DESC, to_address) AS INTEGER)
        AS place,
    to_address AS address, sum(value) AS total_value, count(*) AS tx_count,
    CAST(sum(value) AS DOUBLE)
        / nullif(CAST(sum(sum(value)) OVER (PARTITION BY month) AS DOUBLE), 0) AS value_share
FROM dated_txs
WHERE value IS NOT NULL AND month IS NOT NULL
    AND to_address IN (SELECT address FROM ledger_contracts)
GROUP BY month, to_address
QUALIFY place <= 10
