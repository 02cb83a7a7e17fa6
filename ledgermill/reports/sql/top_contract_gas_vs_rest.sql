WITH calls AS (
    SELECT * FROM dated_txs WHERE to_address IN (SELECT address FROM ledger_contracts)
), leaders AS (
    SELECT to_address FROM calls GROUP BY to_address
    ORDER BY coalesce(sum(value), 0) DESC, to_address LIMIT 10
)
SELECT month, if(to_address IN (SELECT to_address FROM leaders), 'top', 'rest') AS tier,
    count(DISTINCT to_address) AS contract_count, count(*) AS tx_count,
    CAST(sum(gas) AS BIGINT) AS total_gas, avg(gas) AS avg_gas
FROM calls WHERE gas IS NOT NULL AND month IS NOT NULL
GROUP BY month, tier
