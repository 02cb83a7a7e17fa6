WITH firsts AS (
    SELECT month, epoch_us(loaded_at) // 1000000 - block_timestamp AS delay,
        strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month
    FROM dated_txs WHERE month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY loaded_at) = 1
)
SELECT month, count(*) AS tx_count, count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day,
    count(*) FILTER (load_month > month) AS after_month_end,
    max(delay) AS max_lag, avg(delay) AS avg_lag
FROM firsts GROUP BY month
