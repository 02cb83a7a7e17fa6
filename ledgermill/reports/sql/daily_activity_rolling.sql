WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM dated_txs
)
SELECT c.day, count(*) FILTER (t.day = c.day) AS tx_count,
    coalesce(sum(value) FILTER (t.day = c.day), 0) AS total_value, count(t.day) AS week_tx_count,
    CAST(sum(gas_price) AS DOUBLE) / count(gas_price) AS week_avg_gas_price
FROM calendar AS c LEFT JOIN dated_txs AS t ON t.day BETWEEN c.day - 6 AND c.day
GROUP BY c.day
