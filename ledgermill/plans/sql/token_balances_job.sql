-- DuckDB adds numbers of any size exactly but doesn't multiply them, so bits are read by doubling.
WITH transfers AS (
    SELECT to_address AS token, from_address AS sender, '0x' || input_data[35:74] AS payee,
        list_reduce(
            [CAST(digit AS BIGNUM)
                FOR digit IN string_split(CAST(CAST(unhex(input_data[75:]) AS BIT) AS VARCHAR), '')],
            lambda so_far, digit: so_far + so_far + digit) AS quantity
    FROM latest_txs
    WHERE to_address IN (SELECT address FROM ledger_contracts WHERE is_token)
        AND from_address IS NOT NULL
        AND regexp_full_match(input_data, '0x7c3e91d40{24}[0-9a-f]{104}')
), legs AS (
    SELECT token, sender AS holder, true AS sent, CAST(0 AS BIGNUM) - quantity AS change
    FROM transfers
    UNION ALL
    SELECT token, payee, false, quantity FROM transfers
)
SELECT token, holder, count(*) FILTER (sent) AS sent_count,
    count(*) FILTER (NOT sent) AS received_count,
    regexp_replace(CAST(sum(change) AS VARCHAR), '^-0$', '0') AS balance
FROM legs GROUP BY token, holder
