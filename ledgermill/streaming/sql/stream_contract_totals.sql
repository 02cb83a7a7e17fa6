SELECT to_address AS address, count(*) AS tx_count, sum(value) AS total_value,
    CAST(coalesce(sum(gas), 0) AS BIGINT) AS total_gas,
    row_number() OVER (ORDER BY sum(value) DESC, to_address) <= 10 AS in_top_ten
FROM ledger_txs WHERE value IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
GROUP BY to_address
