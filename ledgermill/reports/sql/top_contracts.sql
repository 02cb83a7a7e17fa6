SELECT CAST(row_number() OVER (ORDER BY wei DESC, address) AS INTEGER) AS place,
    address, CAST(wei AS DOUBLE) AS total_value
FROM (
    SELECT to_address AS address, sum(value) AS wei
    FROM export_txs WHERE month IS NOT NULL AND value IS NOT NULL
    GROUP BY to_address
) JOIN export_contracts USING (address)
QUALIFY place <= 10
