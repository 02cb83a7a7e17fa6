WITH methods AS (
    SELECT to_address AS address,
        if(length(input_data) >= 10, input_data[1:10], 'none') AS selector,
        count(*) AS call_count, count(DISTINCT from_address) AS caller_count, avg(gas) AS avg_gas
    FROM ledger_txs
    WHERE input_data IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM ledger_contracts AS c
    WHERE c.address = methods.address AND list_contains(c.selectors, methods.selector)
) AS declared
FROM methods
