SELECT month, n AS tx_count,
    prices[(10 * n + 99) // 100] AS p10, prices[(50 * n + 99) // 100] AS p50,
    prices[(90 * n + 99) // 100] AS p90, prices[(99 * n + 99) // 100] AS p99, weighted_price
FROM (
    SELECT month, count(*) AS n, list(gas_price ORDER BY gas_price) AS prices,
        sum(gas * CAST(gas_price AS HUGEINT)) / nullif(sum(gas), 0) AS weighted_price
    FROM dated_txs WHERE month IS NOT NULL AND gas_price IS NOT NULL
    GROUP BY month
)
