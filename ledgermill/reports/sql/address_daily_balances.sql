WITH usable AS (
    SELECT * FROM latest_txs
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND value IS NOT NULL
        AND day IS NOT NULL
), flows AS (
    SELECT to_address AS address, day, value FROM usable
    UNION ALL SELECT from_address, day, -value FROM usable
)
SELECT address, day, sum(value) AS net_flow,
    sum(sum(value)) OVER (PARTITION BY address ORDER BY day) AS balance
FROM flows GROUP BY address, day
